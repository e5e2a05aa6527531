"""Document fingerprints that can be added and subtracted.

A fingerprint is a sum of wide vectors, one per paragraph, modulo powers of
two. The order of paragraphs doesn't matter, and inserting or deleting one adds
or subtracts its vector. Four lanes of 62 bits come from a hash of the whole
paragraph and tell texts apart. Sixty lanes of 14 bits count, for each bit of
the hashes of its word triples, how many have it set. How much two texts
differ shows in how far these counts are apart, so fingerprints also tell how
alike texts are.

Everything is built from column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mutegate.llm.textkit import text_of

STRONG = 4
STRONG_MASK = (1 << 62) - 1
# A word of the sketch holds four counters of 14 bits, each with a guard bit.
STEP, PER_WORD = 15, 4
ONES = sum(1 << STEP * j for j in range(PER_WORD))
COUNTER = (1 << STEP - 1) - 1
KEEP = ONES * COUNTER
GUARD = ONES << STEP - 1
LANES = STEP * PER_WORD


def fingerprint(text: Column) -> Column:
    """``struct<strong array<long>, sketch array<long>, n long>``."""
    paragraphs = F.split(text, "\n", -1)

    def strong(lane: int) -> Column:
        add = lambda a, p: (a + F.xxhash64(F.lit(lane), p).bitwiseAND(F.lit(STRONG_MASK))).bitwiseAND(F.lit(STRONG_MASK))
        return F.aggregate(paragraphs, F.lit(0).cast("long"), add)

    triple = lambda words: lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))
    triples = F.flatten(F.transform(F.transform(paragraphs, lambda p: F.split(p, " ")), lambda w: F.transform(w, triple(w))))
    zero = F.struct(*(F.lit(0).cast("long").alias(f"w{k}") for k in range(STEP)))

    def count(a: Column, h: Column) -> Column:
        bits = lambda k: F.shiftright(h, k).bitwiseAND(F.lit(ONES))
        return F.struct(*((a[f"w{k}"] + bits(k)).bitwiseAND(F.lit(KEEP)).alias(f"w{k}") for k in range(STEP)))

    sketch = F.aggregate(triples, zero, count, lambda a: F.array(*(a[f"w{k}"] for k in range(STEP))))
    words = F.regexp_count(text, F.lit("[ \n]")) + 1
    return F.struct(F.array(*map(strong, range(STRONG))).alias("strong"), sketch.alias("sketch"), words.cast("long").alias("n"))


def add(a: Column, b: Column) -> Column:
    """The fingerprint of all paragraphs of both."""
    strong = F.zip_with(a["strong"], b["strong"], lambda x, y: (x + y).bitwiseAND(F.lit(STRONG_MASK)))
    sketch = F.zip_with(a["sketch"], b["sketch"], lambda x, y: (x + y).bitwiseAND(F.lit(KEEP)))
    return F.struct(strong.alias("strong"), sketch.alias("sketch"), (a["n"] + b["n"]).alias("n"))


def subtract(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the paragraphs of ``b``."""
    strong = F.zip_with(a["strong"], b["strong"], lambda x, y: (x - y).bitwiseAND(F.lit(STRONG_MASK)))
    sketch = F.zip_with(a["sketch"], b["sketch"], lambda x, y: (x.bitwiseOR(F.lit(GUARD)) - y).bitwiseAND(F.lit(KEEP)))
    return F.struct(strong.alias("strong"), sketch.alias("sketch"), (a["n"] - b["n"]).alias("n"))


def as_text(f: Column) -> Column:
    """The fingerprint in hexadecimal digits."""
    digits = F.transform(F.concat(f["strong"], f["sketch"], F.array(f["n"])), lambda x: F.lpad(F.lower(F.hex(x)), 16, "0"))
    return F.array_join(digits, "")


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: the estimated share of word triples that both texts have.
    Equal fingerprints give 1."""
    expected, half = (a["n"] - b["n"]) / 2, (COUNTER + 1) / 2

    def apart(x: Column, y: Column) -> Column:
        """Squared distances of four pairs of counters from what their texts'
        sizes lead to expect; counters wrap around."""
        one = lambda v, j: F.shiftright(v, STEP * j).bitwiseAND(F.lit(COUNTER))
        wrapped = (F.pmod(one(x, j) - one(y, j) - expected + half, F.lit(2 * half)) - half for j in range(PER_WORD))
        return reduce(lambda p, q: p + q, (d * d for d in wrapped))

    total = F.aggregate(F.zip_with(a["sketch"], b["sketch"], apart), F.lit(0.0), lambda s, d: s + d)
    different = total * 4 / LANES / (a["n"] + b["n"])
    return F.when(a["strong"] == b["strong"], 1.0).otherwise(F.least(F.greatest(1 - different, F.lit(0.0)), F.lit(1.0)))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (``text``) with the column ``fingerprint``. Null texts count as
    empty, repeated rows get equal fingerprints, and an empty table gives an
    empty result. Other columns stay as they are."""
    return docs.withColumn("fingerprint", fingerprint(text_of("text")))


def compare_versions(rows: DataFrame) -> DataFrame:
    """How alike documents are to their edited texts and to other documents.

    ``rows`` has ``doc_id``, ``fingerprint``, the ``edited`` text and
    ``other``, the fingerprint of another document. Returned are ``doc_id,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_other``
    and all columns that are not read. A null edited text counts as empty; a
    document without another one has ``near_other`` 0."""
    read = ("doc_id", "fingerprint", "edited", "other")
    kept = [c for c in rows.columns if c not in read]
    rows = rows.withColumnRenamed("fingerprint", "_own").withColumn("edited", text_of("edited"))
    rows = rows.withColumn("_changed", fingerprint(F.col("edited")))
    own, changed = F.col("_own"), F.col("_changed")
    return rows.select(
        "doc_id",
        *kept,
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(own).alias("fingerprint"),
        as_text(changed).alias("edited_fingerprint"),
        likeness(own, changed).alias("near_edited"),
        F.coalesce(likeness(own, F.col("other")), F.lit(0.0)).alias("near_other"),
    )
