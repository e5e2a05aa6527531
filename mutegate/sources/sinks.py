"""Sinks: route tables, append-only logs and per-batch partitions.

The moderation plan produces one frame with a ``route`` column. It is
written once, partitioned by route, so the blocked, delivered and invalid
(quarantine) tables come out of a single pass over the data; each
``route=...`` folder is a table of its own. Streams write every output under
a ``batch_id`` partition with dynamic overwrite, so a replayed micro-batch
replaces what an interrupted attempt left instead of appending twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def list_versions(spark: SparkSession, path: str, prefix: str = "v=") -> list[int]:
    """Numbers ``n`` of the complete ``<prefix><n>`` folders under ``path``.

    A folder counts only once its writer committed it (``_SUCCESS`` present),
    so a version left half-written by a lost job is never read.
    """
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        tail = name[len(prefix):]
        if st.isDirectory() and name.startswith(prefix) and tail.isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(tail))
    return sorted(out)


def write_routed(routed: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a routed frame as one table per route under ``path``. A rerun
    replaces all of them, also those that are empty now."""
    routed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("route").format(fmt).save(path)


def read_route(spark: SparkSession, path: str, route: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one route table written by :func:`write_routed`. ``schema`` is the
    routed frame's schema (``route`` included); an empty route reads as an
    empty table."""
    return (
        spark.read.schema(schema)
        .format(fmt)
        .load(path)
        .where(F.col("route") == route)
        .drop("route")
    )


def append_log(records: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append records to a log table (a folder of part files)."""
    records.write.mode("append").format(fmt).save(path)


def append_once(records: DataFrame, path: str, run: str) -> DataFrame:
    """Append the records of a named run to a log and return them as the log
    holds them. A run that is repeated after it had appended its records adds
    nothing, and one that was lost while writing starts over. All runs of such a
    log are named."""
    spark, part = records.sparkSession, f"{path}/run={run}"
    if not path_exists(spark, f"{part}/_SUCCESS"):
        records.write.mode("overwrite").parquet(part)
    return spark.read.schema(records.schema).parquet(part)


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Replace partition ``batch_id=<batch_id>`` of the table at ``path``.

    With dynamic partition overwrite only that partition is touched, so a
    replay of the same micro-batch is idempotent.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .format(fmt)
        .save(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    """Read a per-batch table (``batch_id`` included in ``schema``), optionally
    only partitions up to ``upto``; the filter prunes partitions. A table
    no batch has written yet reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    if upto is not None:
        df = df.where(F.col("batch_id") <= upto)
    return df
