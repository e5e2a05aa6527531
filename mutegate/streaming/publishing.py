"""The sender service as a stream: drafts come in ``seq`` order, and each sender
gets its earliest ones published, up to its quota.

The message log under ``out_dir`` is its own memory. Every micro-batch writes the
rows it publishes as part ``upto=<last seq>`` and then, as its commit, how much
each sender used up in it. Drafts up to the latest commit are decided. So neither
a repeated micro-batch nor a whole run repeated with a new checkpoint publishes a
draft twice, however the drafts are cut, and a part without its commit is not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutegate.plans.admin import published_messages
from mutegate.sources.sinks import list_versions
from mutegate.sources.tables import SCHEMAS

LOG = "seq BIGINT, key STRING, sender STRING, receiver STRING, content STRING, blocked BOOLEAN, upto BIGINT"
USED = "sender STRING, used BIGINT, upto BIGINT"


def read_drafts(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drafts from files that land in ``path`` in ``seq`` order."""
    reader = spark.readStream.schema(SCHEMAS["chat_messages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class PublishStream:
    """``foreachBatch`` handler that publishes drafts within ``limits`` (``sender,
    max_messages``). Every ``compact_every`` commits the senders' totals are folded
    into one table, so that a batch does not read all earlier ones."""

    def __init__(self, limits: DataFrame, out_dir: str, compact_every: int = 16):
        self.limits = limits
        self.log, self.commits, self.totals = (f"{out_dir}/{t}" for t in ("log", "used", "totals"))
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commits = list_versions(spark, self.commits, "upto=")
        drafts = batch.where(F.col("seq") > commits[-1]) if commits else batch
        last = drafts.agg(F.max("seq")).first()[0]
        if last is None:
            return
        left = F.col("max_messages") - F.coalesce("used", F.lit(0))
        limits = self.limits.join(self._used(spark, commits), "sender", "left").select("sender", left.alias("max_messages"))
        published_messages(drafts, limits).write.mode("overwrite").parquet(f"{self.log}/upto={last}")
        now = self._read(spark, self.log, LOG, [last]).groupBy("sender").agg(F.count("*").alias("used"))
        now.write.mode("overwrite").parquet(f"{self.commits}/upto={last}")

    def _read(self, spark: SparkSession, path: str, schema: str, parts: list[int]) -> DataFrame:
        if not parts:
            return spark.createDataFrame([], schema).drop("upto")
        read = spark.read.schema(schema).option("basePath", path)
        return read.parquet(*(f"{path}/upto={n}" for n in parts)).drop("upto")

    def _used(self, spark: SparkSession, commits: list[int]) -> DataFrame:
        """``sender, used``: what each sender has published so far."""
        folded = [n for n in list_versions(spark, self.totals, "upto=") if n in commits][-1:]
        later = [n for n in commits if not folded or n > folded[0]]
        parts = self._read(spark, self.totals, USED, folded).union(self._read(spark, self.commits, USED, later))
        used = parts.groupBy("sender").agg(F.sum("used").alias("used"))
        if len(later) < self.compact_every:
            return used
        used.write.mode("overwrite").parquet(f"{self.totals}/upto={commits[-1]}")
        return self._read(spark, self.totals, USED, commits[-1:])

    def published(self, spark: SparkSession) -> DataFrame:
        """All messages published so far."""
        return self._read(spark, self.log, LOG, list_versions(spark, self.commits, "upto="))
