"""Personal data replaced by surrogates that look alike.

Detected values are replaced letter by letter and digit by digit, by a keyed
hash: the same value becomes the same surrogate in every document, in the same
format, script and case. Vowels stay vowels, so that names can be read aloud.
Surrogates that two values would share, or that are somebody's real value, are
drawn again.

Names are replaced word by word, so Maria Jonas, Dr. Jonas and a later Maria stay
one person. Common first names trade places with others of their gender and script.

Everything is built from column expressions.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mutegate.llm.textkit import text_of
from mutegate.session import materialize

# First names by gender and script, all common ones.
FIRST_NAMES = (
    "Alice Anna Clara Emma Julia Laura Maria Olivia Sarah Sophie",
    "Daniel David James John Lucas Michael Paul Peter Robert Thomas",
    "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    "Алексей Андрей Дмитрий Иван Михаил Николай Сергей Юрий",
)
# What stands before the name of a person, whatever the name.
TITLES = "Mr|Mrs|Ms|Miss|Mx|Dr|Prof|Professor|Herr|Herrn|Frau|Monsieur|Madame|Mme|Mlle|Señor|Señora|Sr|Sra|Signor|Signora"
SALUTATIONS = "Dear|Hi|Hello|Hallo|Liebe|Lieber|Bonjour|Cher|Chère|Hola|Querido|Querida|Estimado|Estimada|Уважаемый|Уважаемая"
CLOSINGS = "[Rr]egards|[Ss]incerely|[Ww]ishes|[Tt]ruly|Cheers|Grüßen|Grüße|Cordialement|Saludos|уважением"
# Words in their place that name nobody.
NOBODY = (
    "Sir|Sirs|Madam|All|Everyone|Everybody|Team|Valued|Customer|Customers|Friend|Friends|Colleague|Colleagues"
    "|There|World|God|Damen|Herren|The|I"
)
# What only persons do, and what is only done to persons.
ACTS = "met|married|thanked|replied|smiled|laughed|apologi[sz]ed|was born|lives in|lived in"
DONE_TO = "met|married|thanked|hugged|befriended"
LETTERS = (
    "aeiou", "bcdfghjklmnpqrstvwxyz", "аеёиоуыэюя", "ъь", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
)

# Runs are possessive and begin at their first character, so that long words
# without a match are read once.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
PHONE = r"(?<!\d)(?:\+\d{1,3}[ .-]?)?\(\d{2,5}\)[ .-]?\d{2,4}[ .-]?\d{3,5}(?!\d)|\+\d(?:[ .-]?\d){7,14}(?!\d)"
# Three groups as in North America, or a leading zero and 9 to 12 digits that begin with no date.
DOMESTIC = (
    r"(?<![\d.,-])(?:1[ .-])?[2-9]\d{2}[ .-][2-9]\d{2}[ .-]\d{4}(?![\d]|[.,-]\d)"
    r"|(?<![\d.,:/-])(?!\d\d[ ./-]\d\d[ ./-]\d{4}(?!\d))(?=0\d(?:[ ./-]?\d){7,10}(?![ ./-]?\d))0\d{1,4}(?:[ ./-]\d{2,8}){1,4}"
)
# Cards in one run or in the groups printed on them, and social security numbers.
NUMBER = (
    r"(?<![\d.-])(?=[3-6]|2[2-7])(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4} \d{6} \d{5}|\d{4}-\d{6}-\d{5})(?![\d]|[.-]\d)"
    r"|(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
)
# Keys and tokens hold a long run in which letters follow digits; words joined by signs don't.
SECRET = r"(?<![A-Za-z0-9_-])(?=(?:[A-Za-z0-9]{0,15}[_-]){0,4}[A-Za-z]{0,40}+\d++[A-Za-z])(?=[A-Za-z0-9_-]*?[A-Za-z0-9]{16})[A-Za-z0-9_-]{20,}+"
WORD = r"\p{Lu}[\p{L}-]*+(?:['’]\p{Lu}\p{L}*+)?+"
LISTED = "|".join(f"{n}|{n.upper()}" for names in FIRST_NAMES for n in names.split())
SOMEBODY = rf"(?!(?:\p{{L}}+ ){{0,2}}(?:{TITLES}|{NOBODY})(?!\p{{L}}))"
NAME = "|".join((
    rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{LISTED}) {WORD}",
    rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{TITLES})\.? |(?:{CLOSINGS}),?\s{{1,2}}){SOMEBODY}{WORD}(?: {WORD}){{0,2}}",
    rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{SALUTATIONS}) ){SOMEBODY}{WORD}(?: {WORD}){{0,2}}(?=\s*+(?:[,!:]|$)| *\n)",
    rf"(?=\p{{Lu}})(?<!\p{{L}})(?<!\p{{Lu}}\p{{Ll}}{{1,20}} ){SOMEBODY}{WORD} {WORD}(?= (?:{ACTS})(?!\p{{L}}))",
    rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{DONE_TO}) ){SOMEBODY}{WORD} {WORD}",
))
PERSONAL = "|".join((EMAIL, ADDRESS, PHONE, NUMBER, DOMESTIC, SECRET, NAME))
# Where persons are known by name, any capitalised word may name them again.
PERSONAL_OR_WORD = rf"{PERSONAL}|(?<![\p{{L}}\p{{N}}]){WORD}"
# Every detected value has a digit or an at sign, or is a name.
ANY_PERSONAL = f"[0-9@]|{NAME}"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use ``value`` several times but compute it once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _is_name(value: Column) -> Column:
    return ~value.rlike("[0-9@]")


def _digits_of_card(value: Column) -> Column:
    """The digits of a card number; null for other values."""
    digits = F.translate(value, " -", "")
    return F.when(digits.rlike("^[0-9]{13,19}$"), digits)


def _is_valid(value: Column) -> Column:
    """False for numbers that look like a card's but have a wrong check digit."""
    return F.coalesce(F.call_function("luhn_check", _digits_of_card(value)), F.lit(True))


def _common_names() -> Column:
    return F.array(*(F.lit(n.lower()) for names in FIRST_NAMES for n in names.split()))


def surrogate(value: Column, attempt: Column, key: str) -> Column:
    """The replacement of one detected value; each ``attempt`` gives another,
    except for common first names, which never share one."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), F.lower(value), attempt.cast("string")), 256)

    def pick(alphabet: str, h: Column, i: Column) -> Column:
        return F.substring(F.lit(alphabet), F.pmod(F.xxhash64(h, i), F.lit(len(alphabet))).cast("int") + 1, F.lit(1))

    def replaced(c: Column, i: Column, h: Column, fixed: Column) -> Column:
        low = F.lower(c)
        out = F.when(i >= fixed, c).when(c.between("0", "9"), pick("0123456789", h, i))
        for letters in LETTERS:
            new = pick(letters, h, i)
            out = out.when(F.lit(letters).contains(low), F.when(c == low, new).otherwise(F.upper(new)))
        new = pick(LETTERS[0], h, i)  # for letters with accents and other scripts
        return out.when(c.rlike(r"\p{L}"), F.when(c == low, new).otherwise(F.upper(new))).otherwise(c)

    def spelled(text: Column, h: Column, fixed: Column) -> Column:
        return F.array_join(F.transform(F.split(text, ""), lambda c, i: replaced(c, i, h, fixed)), "")

    everything = F.char_length(value)
    domain_end = everything - F.char_length(F.regexp_extract(value, r"\.\p{L}+$", 0))
    octets = lambda h: F.array_join(F.transform(F.array(*map(F.lit, range(4))), lambda i: F.pmod(F.xxhash64(h, i), F.lit(254)) + 1), ".")

    is_upper = (value == F.upper(value)) & (everything > 1)
    in_case = lambda name: F.when(is_upper, F.upper(name)).otherwise(name)

    # Short names run out of surrogates; later attempts get longer ones.
    longer = lambda h: in_case(F.left(F.translate(h, "0123456789", "aeiounrstl"), F.floor(attempt / 4).cast("int")))

    def named(h: Column) -> Column:
        out = F.concat(spelled(value, h, everything), longer(h))
        for i, names in enumerate(map(str.split, FIRST_NAMES)):
            turn = int(hashlib.sha256(f"{key}|{i}".encode()).hexdigest(), 16) % (len(names) - 1) + 1
            for name, other in zip(names, names[turn:] + names[:turn]):
                out = F.when(F.lower(value) == name.lower(), F.when(value == F.lower(value), other.lower()).otherwise(in_case(F.lit(other)))).otherwise(out)
        return out

    def numbered(h: Column) -> Column:
        """A card number with a valid check digit."""
        begin = spelled(F.left(value, everything - 1), h, everything)
        last = F.filter(F.split(F.lit("0123456789"), ""), lambda d: F.call_function("luhn_check", F.concat(F.translate(begin, " -", ""), d)))
        return F.concat(begin, F.get(last, F.lit(0)))

    return _let(
        seed,
        lambda h: F.when(value.contains("@"), spelled(value, h, domain_end))
        .when(value.rlike(rf"^(?:{ADDRESS})$"), octets(h))
        .when(_is_name(value), named(h))
        .when(_digits_of_card(value).isNotNull(), numbered(h))
        .otherwise(spelled(value, h, everything)),
    )


def redrawn_values(values: DataFrame, key: str) -> DataFrame:
    """``value, attempt`` for those of the distinct ``values`` whose first
    surrogate is taken. Of values that want the same one, the first in order
    gets it; the others, and those whose surrogate is itself a detected value,
    draw again until all are distinct."""
    drawn = materialize(values.select("value", F.lit(0).alias("attempt")), "surrogate_values")
    while True:
        made = drawn.withColumn("made", F.lower(surrogate(F.col("value"), F.col("attempt"), key)))
        made = materialize(made, "surrogates")
        owner = F.min(F.struct("attempt", "value"))
        shared = made.groupBy("made").agg(owner.alias("owner"), F.count("*").alias("n")).where("n > 1")
        twice = made.join(shared, "made").where("struct(attempt, value) <> owner").select("value")
        real = made.join(made.select(F.col("value").alias("real")), F.col("made") == F.col("real"), "left_semi")
        real = real.union(made.where(F.array_contains(_common_names(), F.col("made"))))
        again = materialize(twice.union(real.select("value")).distinct(), "surrogates_again")
        if again.isEmpty():
            return drawn.where("attempt > 0")
        again = again.withColumnRenamed("value", "_again")
        drawn = made.join(again, made["value"] == again["_again"], "left")
        next_attempt = F.col("attempt") + F.when(F.col("_again").isNull(), 0).otherwise(1)
        drawn = materialize(drawn.select("value", next_attempt.alias("attempt")), "surrogate_values")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id, text,
    n_replaced``, with surrogates for e-mail and network addresses, phone, card
    and account numbers, keys and tokens, and names of persons.

    Persons are found by a common first name before a surname, or by what stands
    beside the name: a title, a greeting, a closing, or a verb for what only persons
    do. In a text that names them so, every capitalised word of their name counts.
    Other names in running text stay.

    ``key`` is the secret that decides on the surrogates. Values that differ
    only in case get surrogates that differ only in case. Null texts count as
    empty. Repeated rows are treated alike. An empty table gives an empty
    result. Other columns are not read."""
    rows = docs.select(F.col("doc_id").cast("long"), text_of("text").alias("text"))
    found = F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0))
    found = F.when(F.col("text").rlike(ANY_PERSONAL), found).otherwise(F.array().cast("array<string>"))
    found = F.filter(found, _is_valid)
    parts = F.flatten(F.transform(found, lambda v: F.when(_is_name(v), F.split(F.lower(v), " ")).otherwise(F.array(F.lower(v)))))
    rows = materialize(rows.withColumn("parts", F.array_distinct(parts)), "personal_data")
    mentions = rows.select("doc_id", F.explode(F.array_except("parts", _common_names())).alias("value"))
    mentions = materialize(mentions, "mentions")
    redrawn = redrawn_values(mentions.select("value").distinct(), key)
    redrawn = redrawn.withColumnRenamed("value", "_value")
    special = mentions.join(redrawn, mentions["value"] == redrawn["_value"]).select("doc_id", "value", "attempt").distinct()
    special = special.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("value", "attempt")).alias("redrawn"))
    special = materialize(special, "redrawn_mentions")  # few, so that texts stay where they are

    names = F.filter("parts", _is_name)
    rows = rows.join(special, rows["doc_id"].eqNullSafe(special["_id"]), "left").withColumn("names", names)
    own = lambda v: F.get(F.filter("redrawn", lambda r: r["value"] == F.lower(v)), F.lit(0))["attempt"]
    made = lambda v: surrogate(v, F.coalesce(own(v), F.lit(0)), key)
    named = lambda v: F.array_join(F.transform(F.split(v, " "), lambda w: F.when(F.array_contains("names", F.lower(w)), made(w)).otherwise(w)), " ")

    def replaced(pattern: str, new: Callable[[Column], Column]) -> Column:
        """The text with new values, and how many there are. What stands between
        the values is one piece longer than the values."""
        values = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))

        def put(pairs: Column) -> Column:
            pieces = F.zip_with(F.split("text", pattern, -1), pairs, lambda rest, p: F.concat(rest, F.coalesce(p["new"], F.lit(""))))
            changed = F.filter(pairs, lambda p: p["old"] != p["new"])
            return F.struct(F.array_join(pieces, "").alias("text"), F.size(changed).alias("n_replaced"))

        return _let(F.transform(values, lambda v: F.struct(v.alias("old"), new(v).alias("new"))), put)

    other = lambda v: F.when(_is_valid(v), made(v)).otherwise(v)
    result = (
        F.when(F.size("parts") == 0, F.struct("text", F.lit(0).alias("n_replaced")))
        .when(F.size("names") == 0, replaced(PERSONAL, other))
        .otherwise(replaced(PERSONAL_OR_WORD, lambda v: F.when(_is_name(v), named(v)).otherwise(other(v))))
    )
    return rows.select("doc_id", result.alias("result")).select("doc_id", "result.text", "result.n_replaced")


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data. The key comes
    from the setting ``spark.mutegate.surrogateKey``, so that it stays secret.
    Without it a new key is drawn, and surrogates differ from run to run."""
    key = spark.conf.get("spark.mutegate.surrogateKey", None) or secrets.token_hex(32)
    return replace_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"), key)
