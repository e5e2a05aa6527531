"""Rule tables maintained as streams of upserts.

The stored table is log-structured: each micro-batch writes its own
records as partition ``batch_id`` of the table's log (replays overwrite
it), and every ``compact_every`` batches the records since the last version
are upserted into it, by key and with the same merge as the batch job,
giving version ``v=<batch_id>``. The table as of any batch is the latest
version upserted with the records logged after it, so a batch costs a write
of its own records, not a rewrite of the whole table, and a restart resumes
from the last committed version and log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mutegate.operators.upsert import upsert_block_lists, upsert_word_flags
from pyspark.sql import functions as F

from mutegate.sources.sinks import list_versions, read_batches, write_batch
from mutegate.streaming.events import block_updates_of, word_updates_of

BLOCK_LISTS = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("blocked_users", T.ArrayType(T.StringType())),
        T.StructField("last_seq", T.LongType()),
    ]
)
WORD_FLAGS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("banned", T.BooleanType()),
        T.StructField("seq", T.LongType()),
    ]
)

BLOCK_RECORDS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("blocked_users", T.ArrayType(T.StringType())),
        T.StructField("batch_id", T.LongType()),
    ]
)
WORD_RECORDS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("banned", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

KINDS = {
    "block": (BLOCK_LISTS, BLOCK_RECORDS, block_updates_of, upsert_block_lists),
    "word": (WORD_FLAGS, WORD_RECORDS, word_updates_of, upsert_word_flags),
}


def read_version(spark: SparkSession, table_dir: str, schema: T.StructType, below: int | None = None) -> DataFrame:
    """The latest version of a versioned table (optionally the latest below
    ``below``); an empty table when there is none."""
    versions = [v for v in list_versions(spark, table_dir) if below is None or v < below]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir}/v={max(versions)}")


class RuleTableStream:
    """``foreachBatch`` handler upserting the ``block`` or ``word`` table."""

    def __init__(self, table_dir: str, kind: str, compact_every: int = 16):
        if kind not in KINDS:
            raise ValueError(f"kind must be one of {tuple(KINDS)}")
        self.table_dir = table_dir
        self.compact_every = compact_every
        self.schema, self.records, self.select, self.merge = KINDS[kind]

    def _log(self) -> str:
        return f"{self.table_dir}/log"

    def _versions(self, spark: SparkSession, upto: int | None) -> list[int]:
        return [v for v in list_versions(spark, self.table_dir) if upto is None or v <= upto]

    def as_of(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The table after batch ``upto`` (after the last batch when None)."""
        versions = self._versions(spark, upto)
        base = max(versions) if versions else -1
        stored = read_version(spark, self.table_dir, self.schema, below=base + 1)
        log = read_batches(spark, self._log(), self.records, upto=upto).where(F.col("batch_id") > base)
        return self.merge(stored, log.drop("batch_id"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(self.select(batch), self._log(), batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.as_of(spark, batch_id).write.mode("overwrite").parquet(f"{self.table_dir}/v={batch_id}")

    def current(self, spark: SparkSession) -> DataFrame:
        return self.as_of(spark)
