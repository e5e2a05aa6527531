"""How many different people write to each receiver, by day and by week.

A sudden rise shows a pile-on. Each micro-batch is reduced to one sketch of the
senders per routing key and day, and only the sketches are kept. Sketches merge
without loss, in any order and any number of times, so late messages, repeated
batches and restarts need no second look at old messages. Every ``fold_every``
batches the sketches so far are merged into one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutegate.sources.sinks import list_versions, read_batches, write_batch

SKETCHES = "key STRING, day DATE, senders BINARY, batch_id BIGINT"
PRECISION = 15  # 2**15 registers: a standard error of about 0.6%
DAYS = 7


def daily_sketches(messages: DataFrame) -> DataFrame:
    """``key, day, senders``: a sketch of the distinct exact senders per routing
    key and UTC date of ``sent_at``. Null keys and senders take no part."""
    rows = messages.where(F.col("key").isNotNull() & F.col("sender").isNotNull())
    return rows.groupBy("key", F.to_date("sent_at").alias("day")).agg(F.hll_sketch_agg("sender", PRECISION).alias("senders"))


def _merged(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("key", "day").agg(F.hll_union_agg("senders").alias("senders"))


def weekly_senders(sketches: DataFrame) -> DataFrame:
    """``key, day, day_senders, week_senders`` for each day on which a key has
    messages; the week is that of the seven dates ending with the day."""
    days = _merged(sketches)
    weeks = days.select("key", F.explode(F.expr(f"sequence(day, date_add(day, {DAYS - 1}))")).alias("day"), "senders")
    weeks = _merged(weeks).withColumnRenamed("senders", "week")
    estimate = [F.hll_sketch_estimate(c).cast("double").alias(f"{n}_senders") for c, n in (("senders", "day"), ("week", "week"))]
    return days.join(weeks, ["key", "day"]).select("key", "day", *estimate)


class FanInStream:
    """``foreachBatch`` handler that keeps the sketches under ``state_dir``."""

    def __init__(self, state_dir: str, fold_every: int = 16):
        self.sketches, self.folded = f"{state_dir}/sketches", f"{state_dir}/folded"
        self.fold_every = fold_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(daily_sketches(batch), self.sketches, batch_id)
        if (batch_id + 1) % self.fold_every == 0:
            stored = _merged(self._stored(batch.sparkSession, batch_id))
            stored.write.mode("overwrite").parquet(f"{self.folded}/upto={batch_id}")

    def _stored(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The latest merged table (made before batch ``before``) and all later
        sketches."""
        versions = [n for n in list_versions(spark, self.folded, "upto=") if before is None or n < before]
        later = read_batches(spark, self.sketches, SKETCHES, before)
        if not versions:
            return later.drop("batch_id")
        old = spark.read.parquet(f"{self.folded}/upto={versions[-1]}")
        return old.unionByName(later.where(F.col("batch_id") > versions[-1]).drop("batch_id"))

    def current(self, spark: SparkSession) -> DataFrame:
        """The figures over all messages so far."""
        return weekly_senders(self._stored(spark))
