"""Quality of documents, with what their sites tell about them.

A classifier reads each text on its own. Hierarchical empirical Bayes then
adds the site: the mean quality of a host is shrunk toward the global mean,
and that of each path on the host toward the host's, the more the fewer
documents it has. How strongly is estimated from how much sites differ. The
path's posterior replaces the global rate as the prior of its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mutegate.llm.logistic import fit_logistic
from mutegate.llm.textkit import byte_chunks, fold_bytes, keep_one_row_each, mix, rolling_sums, span_hashes, word_spans
from mutegate.session import materialize

TRAINING_ROWS = 20_000  # most labelled documents that the classifier is fitted on
KEEP_FROM = 0.5

# Groups of bytes whose shares in a text are features, each a regular set.
BYTE_GROUPS = (
    range(97, 123),  # a-z
    range(65, 91),  # A-Z
    range(48, 58),  # digits
    b" ",
    b"\n",
    b".",
    b",",
    b"!?",
    b"|\t",
    b"#$%&*@^~+=<>\\/_",
    b"\"'()[]{}-:;",
    range(128, 256),  # letters beyond ASCII
)
_GROUP = np.full(256, len(BYTE_GROUPS), np.int64)
for _i, _bytes in enumerate(BYTE_GROUPS):
    _GROUP[list(_bytes)] = _i
N_GROUPS = len(BYTE_GROUPS) + 1


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features for each text of a chunk; all 0 for an empty one."""
    n, size = len(offsets) - 1, np.diff(offsets)
    some = np.maximum(size, 1)
    row = np.repeat(np.arange(n), size)
    shares = np.bincount(row * N_GROUPS + _GROUP[data], minlength=n * N_GROUPS).reshape(n, N_GROUPS) / some[:, None]
    starts, ends, first = word_spans(data, offsets)
    words = np.diff(first)
    own = np.repeat(np.arange(n), words)
    length = ends - starts
    mean = lambda v: np.bincount(own, v, n) / np.maximum(words, 1)
    distinct, top = np.zeros(n), np.zeros(n)
    if len(starts):
        hashes = span_hashes(rolling_sums(fold_bytes(data)), starts, ends)
        _, at, times = np.unique(mix(hashes + own.astype(np.uint64)), return_index=True, return_counts=True)
        distinct = np.bincount(own[at], minlength=n) / np.maximum(words, 1)
        np.maximum.at(top, own[at], times)
        top /= np.maximum(words, 1)
    capital = (data[starts] >= 65) & (data[starts] <= 90)
    columns = [
        shares, np.log1p(size), np.log1p(words), mean(length), mean(length <= 2), mean(length >= 15), mean(capital),
        distinct, top, np.sqrt(shares[:, [1, 2, 7, 8, 9]]),
    ]
    return np.column_stack(columns).astype(np.float32)


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_features(data, offsets) for _, data, offsets in byte_chunks(batch.column("text"))]
        if rows:
            features = pa.array(list(np.concatenate(rows)), pa.list_(pa.float32()))
            kept = [batch.column(c) for c in batch.schema.names if c != "text"]
            yield pa.record_batch([*kept, features], [*(c for c in batch.schema.names if c != "text"), "features"])


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.ln(p / (1 - p))


def site_posteriors(rows: DataFrame, levels: list[str]) -> DataFrame:
    """Shrunken mean of ``evidence`` for each site: one row per combination of
    ``levels``, with the columns ``posterior_1``, ``posterior_2``, ... from the
    widest level to the narrowest, and ``global_rate``.

    Rows are summed up once for the narrowest sites, and those sums again for
    wider ones. Each level's prior strength comes from the spread of its sites
    around their parents beyond what chance explains (method of moments)."""
    sums = materialize(rows.groupBy(*levels).agg(F.sum("evidence").alias("good"), F.count("*").alias("n")), "site_sums")
    good, n = sums.agg(F.sum("good"), F.sum("n")).first()
    rate = good / n if n else 0.5
    out = sums.select(*levels, F.lit(rate).alias("global_rate"))
    parent, above = F.lit(rate), []
    posteriors = None
    for i in range(1, len(levels) + 1):
        keys = levels[:i]
        level = sums.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        if posteriors is not None:
            level = _join_sites(level, posteriors, above)
            parent = F.col(f"posterior_{i - 1}")
        mean = F.col("good") / F.col("n")
        chance = parent * (1 - parent)
        extra = F.sum(F.col("n") * (F.pow(mean - parent, F.lit(2)) - chance / F.col("n"))) / F.sum("n")
        spread, usual = level.agg(extra, F.sum(chance * F.col("n")) / F.sum("n")).first()
        strength = min(max((usual or 0.25) / max(spread or 0.0, 1e-6) - 1, 1.0), 1e6)
        posterior = (F.col("good") + parent * strength) / (F.col("n") + strength)
        posteriors = level.select(*keys, *(f"posterior_{j}" for j in range(1, i)), posterior.alias(f"posterior_{i}"))
        above = keys
    return _join_sites(posteriors, out, levels)


def _join_sites(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join on ``keys``, null matching null; the key columns stand once."""
    right = right.select(*(F.col(k).alias(f"_{k}") for k in keys), *(c for c in right.columns if c not in keys))
    same = reduce(lambda a, b: a & b, (left[k].eqNullSafe(right[f"_{k}"]) for k in keys))
    return left.join(right, same).drop(*(f"_{k}" for k in keys))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: tuple[str, ...] = ("source", "lang"),
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text`` and ``levels``, the
    host first, then paths on it): ``doc_id``, ``evidence`` (what the text
    alone says), ``site_posterior``, ``score`` and ``keep``.

    The classifier is fitted on ``labels`` (``doc_id``, ``quality`` 0 or 1), on
    at most ``training_rows`` of them, picked by a hash of their id. Labels
    that are null or have no document are left out; without labels of both
    kinds the text says nothing. A null text counts as empty, and a null host
    or path is a site of its own. Repeated rows are scored alike. An empty
    table gives an empty result. Other columns are not read."""
    levels = list(levels)
    narrow = docs.select(F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in levels), "text")
    schema = ", ".join(["doc_id long", *(f"`{c}` string" for c in levels), "features array<float>"])
    featured = materialize(narrow.mapInArrow(_featured, schema), "quality_features")

    known = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long"), "quality")
    sample = featured.select("doc_id", "features").join(known, "doc_id")
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows).toPandas()
    width = text_features(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1]
    x = np.array(sample["features"].tolist(), float).reshape(-1, width)
    weights, bias = fit_logistic(x, sample["quality"].to_numpy(float))

    terms = F.zip_with("features", F.array(*(F.lit(float(w)) for w in weights)), lambda f, w: f * w)
    raw = F.aggregate(terms, F.lit(bias), lambda a, b: a + b)
    evidence = 1 / (1 + F.exp(-F.least(F.greatest(raw, F.lit(-30.0)), F.lit(30.0))))
    rows = featured.select("doc_id", *levels, evidence.alias("evidence"))
    sites = site_posteriors(rows, levels).withColumnRenamed(f"posterior_{len(levels)}", "site_posterior")
    log_odds = _logit(F.col("evidence")) - _logit(F.col("global_rate")) + _logit(F.col("site_posterior"))
    scored = _join_sites(rows, sites, levels).withColumn("score", 1 / (1 + F.exp(-log_odds)))
    return scored.select("doc_id", "evidence", "site_posterior", "score", (F.col("score") >= KEEP_FROM).alias("keep"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the classifier rejects. Of rows that share
    their id and text one stays; rows that share an id, a null one included, stay
    if one of them is accepted. An empty table stays empty."""
    return keep_one_row_each(docs, score_quality(docs, labels).where("keep"), "doc_id")


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, from its text and its site."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_quality(docs, labels)
