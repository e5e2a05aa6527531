"""Codecs between raw log records and typed frames, as column expressions.

Raw records are ``(key BINARY, value BINARY)`` as a message broker hands
them out. Message and block-list values are UTF-8 JSON objects; word-rule
values are one flag byte. Decoding uses Spark's variant type: the value is
parsed once with ``try_parse_json`` and every member's JSON type is checked
with ``schema_of_variant``, so a number where a string belongs, ``"true"``
where a boolean belongs, truncated text or a non-object are all rejected
(the permissive ``from_json`` would silently turn some of them into strings).
Encoding is ``to_json`` with null members kept, so decode inverts encode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mutegate.operators.ordering import with_previous
from mutegate.sources.tables import TOPIC_BLOCK_UPDATES, TOPIC_MESSAGES, TOPIC_WORD_UPDATES

REASON_BAD_JSON = "bad_json"
REASON_BAD_FLAG = "bad_flag"

_ARRAY_OF_STRINGS = ("ARRAY<STRING>", "ARRAY<VOID>", "VOID")


def _parsed(value: str = "value") -> Column:
    """The value parsed as JSON, or null if it is not one valid UTF-8 JSON text.

    The parser stops after the first value and ignores what follows, so the
    text must also parse as an array's only element and as a member's value."""
    text = F.col(value).cast("string")
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    alone &= F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(F.is_valid_utf8(text) & alone, F.try_parse_json(text))


def _member_type(v: Column, member: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{member}", "variant"))


def _member_ok(v: Column, member: str, allowed: tuple[str, ...]) -> Column:
    t = _member_type(v, member)
    return t.isNull() | t.isin(*allowed)


def _is_object(v: Column) -> Column:
    return v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT<")


def message_texts_ok(v: Column) -> Column:
    """An object whose content, receiver and sender have the right type."""
    strings = ("STRING", "VOID")
    return (
        _is_object(v)
        & _member_ok(v, "content", strings)
        & _member_ok(v, "receiver", strings)
        & _member_ok(v, "sender", strings)
    )


def message_value_ok(v: Column) -> Column:
    return message_texts_ok(v) & _member_ok(v, "blocked", ("BOOLEAN", "VOID"))


def block_value_ok(v: Column) -> Column:
    return _is_object(v) & _member_ok(v, "userName", ("STRING", "VOID")) & _member_ok(v, "blockedUsers", _ARRAY_OF_STRINGS)


def flag_ok(value: Column) -> Column:
    return F.hex(value).isin("00", "01")


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def parse_records(wire: DataFrame) -> DataFrame:
    """Every record with a value, decoded once for its topic: the typed
    columns of all three topics (null where they do not apply) and ``ok``.

    Each JSON value is parsed a single time; the decoders and the quarantine
    are filters and projections of this one frame, so a job that needs
    several of them can write it once and read it back.
    """
    topic = F.col("topic")
    is_json = topic.isin(TOPIC_MESSAGES, TOPIC_BLOCK_UPDATES)
    r = wire.where(F.col("value").isNotNull() & topic.isin(TOPIC_MESSAGES, TOPIC_BLOCK_UPDATES, TOPIC_WORD_UPDATES))
    r = r.withColumn("_v", F.when(is_json, _parsed()))
    v = F.col("_v")
    ok = (
        F.when(topic == TOPIC_MESSAGES, F.coalesce(message_value_ok(v), F.lit(False)))
        .when(topic == TOPIC_BLOCK_UPDATES, F.coalesce(block_value_ok(v), F.lit(False)))
        .otherwise(flag_ok(F.col("value")))
    )
    return r.select(
        "seq",
        "topic",
        "log_partition",
        "log_offset",
        "value",
        _text("key").alias("key_text"),
        F.try_variant_get(v, "$.sender", "string").alias("sender"),
        F.try_variant_get(v, "$.receiver", "string").alias("receiver"),
        F.try_variant_get(v, "$.content", "string").alias("content"),
        F.coalesce(F.try_variant_get(v, "$.blocked", "boolean"), F.lit(False)).alias("blocked"),
        F.try_variant_get(v, "$.userName", "string").alias("user_name"),
        F.try_variant_get(v, "$.blockedUsers", "array<string>").alias("blocked_users"),
        (F.hex("value") == "01").alias("banned"),
        ok.alias("ok"),
    )


def messages_of(parsed: DataFrame) -> DataFrame:
    """Decodable message records of a :func:`parse_records` frame."""
    return parsed.where((F.col("topic") == TOPIC_MESSAGES) & F.col("ok")).select(
        "seq", F.col("key_text").alias("key"), "sender", "receiver", "content", "blocked"
    )


def block_updates_of(parsed: DataFrame) -> DataFrame:
    return parsed.where((F.col("topic") == TOPIC_BLOCK_UPDATES) & F.col("ok")).select(
        "seq", F.col("key_text").alias("key"), "user_name", "blocked_users"
    )


def word_updates_of(parsed: DataFrame) -> DataFrame:
    return parsed.where((F.col("topic") == TOPIC_WORD_UPDATES) & F.col("ok")).select(
        "seq", F.col("key_text").alias("word"), "banned"
    )


def rejects_of(parsed: DataFrame) -> DataFrame:
    """Undecodable records of a :func:`parse_records` frame, with a reason."""
    reason = F.when(F.col("topic") == TOPIC_WORD_UPDATES, F.lit(REASON_BAD_FLAG)).otherwise(F.lit(REASON_BAD_JSON))
    return parsed.where(~F.col("ok")).select("seq", "topic", "log_partition", "log_offset", reason.alias("reason"), "value")


def recoverable() -> Column:
    """True for a rejected record of :func:`parse_records` or :func:`rejects_of`
    that is a message with nothing wrong but the type of its ``blocked`` flag."""
    return F.coalesce((F.col("topic") == TOPIC_MESSAGES) & message_texts_ok(_parsed()), F.lit(False))


def recovered_messages(parsed: DataFrame) -> DataFrame:
    """The :func:`recoverable` messages as typed rows. Moderation decides
    ``blocked`` itself, so the flag they came with is dropped for false."""
    return parsed.where(~F.col("ok") & recoverable()).select(
        "seq", F.col("key_text").alias("key"), "sender", "receiver", "content", F.lit(False).alias("blocked")
    )


def decode_messages(wire: DataFrame) -> DataFrame:
    """Decodable message records as typed rows (deletion markers dropped)."""
    return messages_of(parse_records(wire.where(F.col("topic") == TOPIC_MESSAGES)))


def decode_block_updates(wire: DataFrame) -> DataFrame:
    return block_updates_of(parse_records(wire.where(F.col("topic") == TOPIC_BLOCK_UPDATES)))


def decode_word_updates(wire: DataFrame) -> DataFrame:
    return word_updates_of(parse_records(wire.where(F.col("topic") == TOPIC_WORD_UPDATES)))


def rejected(wire: DataFrame) -> Column:
    """True for a record with a value its topic's decoder rejects."""
    v = _parsed()
    topic = F.col("topic")
    bad = (
        F.when(topic == TOPIC_MESSAGES, ~F.coalesce(message_value_ok(v), F.lit(False)))
        .when(topic == TOPIC_BLOCK_UPDATES, ~F.coalesce(block_value_ok(v), F.lit(False)))
        .when(topic == TOPIC_WORD_UPDATES, ~flag_ok(F.col("value")))
        .otherwise(F.lit(False))
    )
    return F.col("value").isNotNull() & bad


def quarantine(wire: DataFrame) -> DataFrame:
    """Every undecodable record with its topic, position, reason and bytes."""
    return rejects_of(parse_records(wire))


def _utf8(c: Column) -> Column:
    return F.encode(c, "UTF-8")


def encode_messages(messages: DataFrame, *carry: str) -> DataFrame:
    """``seq, key, value``: key bytes and the JSON value the services read,
    followed by the columns named in ``carry``."""
    body = F.struct(
        F.col("content").alias("content"),
        F.col("receiver").alias("receiver"),
        F.col("sender").alias("sender"),
        F.coalesce(F.col("blocked"), F.lit(False)).alias("blocked"),
    )
    return messages.select(
        "seq",
        _utf8(F.col("key")).alias("key"),
        _utf8(F.to_json(body, {"ignoreNullFields": "false"})).alias("value"),
        *carry,
    )


def encode_block_updates(block_updates: DataFrame) -> DataFrame:
    body = F.struct(F.col("user_name").alias("userName"), F.col("blocked_users").alias("blockedUsers"))
    return block_updates.select(
        "seq",
        _utf8(F.col("key")).alias("key"),
        _utf8(F.to_json(body, {"ignoreNullFields": "false"})).alias("value"),
    )


def encode_word_updates(word_updates: DataFrame) -> DataFrame:
    flag = F.when(F.col("banned"), F.unhex(F.lit("01"))).when(~F.col("banned"), F.unhex(F.lit("00")))
    return word_updates.select("seq", _utf8(F.col("word")).alias("key"), flag.alias("value"))


def log_health(wire: DataFrame) -> DataFrame:
    """Per (topic, partition): counts, markers, rejects and offset gaps."""
    return (
        wire.withColumn("_rejected", rejected(wire))
        .groupBy("topic", "log_partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.count_if(F.col("key").isNull()).alias("null_keys"),
            F.count_if("_rejected").alias("rejected"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            F.countDistinct("log_offset").alias("distinct_offsets"),
        )
        .select(
            "topic",
            "log_partition",
            F.col("records").cast("long"),
            F.col("null_values").cast("long"),
            F.col("null_keys").cast("long"),
            F.col("rejected").cast("long"),
            "first_offset",
            "last_offset",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets")).cast("long").alias("gaps"),
        )
    )


def drop_retries(wire: DataFrame) -> DataFrame:
    """Drop producer retries: records whose key and value equal those of the
    previous record present in their log partition."""
    record = F.struct("key", "value")
    x = with_previous(wire, ["topic", "log_partition"], "log_offset", record, "_before")
    return x.where(~F.col("_before").eqNullSafe(record)).select(*wire.columns)
