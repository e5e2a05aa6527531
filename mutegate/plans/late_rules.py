"""How far arrival order and send time disagree about rules.

Moderation counts a rule for the messages that arrive after it. A rule that was
sent before a message but arrived after it came too late for that message. This
report lists such rules, with how many messages overtook each and how many of
them the rule is about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutegate.functions.casefold import fold
from mutegate.operators.masking import folded_pieces
from mutegate.operators.overtaking import RANGE, count_overtaken
from mutegate.session import materialize, work_dir
from mutegate.sources import tables

BLOCKS, WORDS = "block_updates", "word_updates"


def _points(rows: DataFrame) -> DataFrame:
    return rows.select("g", F.col("seq").alias("x"), F.unix_micros("sent_at").alias("y"), F.lit(1).cast("long").alias("n"))


def late_rule_records(
    messages: DataFrame, block_updates: DataFrame, word_updates: DataFrame, size: int = RANGE
) -> tuple[DataFrame, DataFrame]:
    """``rule_log, seq, sent_at, messages, affected`` for every rule record that
    some message with a smaller ``seq`` was sent after, and ``rule_log, records,
    late`` with the totals of each log.

    ``affected`` counts the overtaking messages that a block record would block
    (same key, sender listed, ignoring case) or that hold a word record's word as
    a piece. Lifts count as well as bans, deletion markers do not. Replayed
    records count once."""
    logs = [log.withColumn("rule_log", F.lit(name)) for log, name in ((block_updates, BLOCKS), (word_updates, WORDS))]
    rules = logs[0].unionByName(logs[1], allowMissingColumns=True).dropDuplicates(["rule_log", "seq"])
    rules = materialize(rules.withColumn("id", F.monotonically_increasing_id()), "rules")
    queries = rules.select("id", F.lit("").alias("g"), F.col("seq").alias("x"), F.unix_micros("sent_at").alias("y"))
    overtaken = count_overtaken(queries, _points(messages.withColumn("g", F.lit(""))), size)
    late = rules.join(overtaken.where("overtaken > 0").withColumnRenamed("overtaken", "messages"), "id")
    late = materialize(late, "late_rules")

    # What a late rule is about: a (key, sender) pair or a word.
    pair = F.to_json(F.array("key", "user"))
    blocks = late.where((F.col("rule_log") == BLOCKS) & F.col("key").isNotNull())
    blocks = blocks.select("id", "seq", "sent_at", "key", F.explode("blocked_users").alias("user")).where("user is not null")
    blocks = blocks.withColumn("user", fold("user")).select("id", "seq", "sent_at", pair.alias("g"))
    words = late.where((F.col("rule_log") == WORDS) & F.col("banned").isNotNull() & (F.col("word") != ""))
    words = words.select("id", "seq", "sent_at", F.concat(F.lit("w"), fold("word")).alias("g"))
    about = blocks.union(words).distinct().withColumn("rule", F.col("id")).drop("id")
    about = materialize(about.withColumn("id", F.monotonically_increasing_id()), "late_rule_subjects")

    senders = messages.where("key is not null and sender is not null").withColumn("user", fold("sender"))
    pieces = folded_pieces(messages, ("sent_at",)).select("seq", "sent_at", F.concat(F.lit("w"), "word").alias("g")).distinct()
    held = senders.select("seq", "sent_at", pair.alias("g")).union(pieces)
    held = held.join(about.select("g").distinct(), "g", "left_semi")
    queries = about.select("id", "g", F.col("seq").alias("x"), F.unix_micros("sent_at").alias("y"))
    affected = count_overtaken(queries, _points(held), size).join(about.select("id", "rule"), "id")
    affected = affected.groupBy(F.col("rule").alias("id")).agg(F.sum("overtaken").alias("affected"))

    found = late.join(affected, "id", "left")
    found = found.select("rule_log", "seq", "sent_at", "messages", F.coalesce("affected", F.lit(0)).cast("long").alias("affected"))
    totals = rules.join(late.select("id", F.lit(1).alias("late")), "id", "left").groupBy("rule_log")
    return found, totals.agg(F.count("*").alias("records"), F.count("late").alias("late"))


def late_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The late rules of the tables; the totals of each log are written beside
    them, in folder ``totals``."""
    found, totals = late_rule_records(
        tables.messages(spark, tables_dir),
        tables.read_table(spark, tables_dir, BLOCKS),
        tables.read_table(spark, tables_dir, WORDS),
    )
    out_dir = work_dir(spark, "late_rules")
    found.write.parquet(f"{out_dir}/records")
    totals.write.parquet(f"{out_dir}/totals")
    return spark.read.parquet(f"{out_dir}/records")
