"""Session settings and the shared work folder.

Jobs that write tables (route sinks, rule tables, stream state) put them
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, in a
fresh sub-folder per run. The library never invents a machine-local folder:
if the setting is missing it stops and says so.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the plans are designed for: adaptive execution re-plans joins at
# runtime (broadcasting a side only once its real size is known) and splits
# skewed partitions; dynamic partition overwrite makes every per-batch write
# idempotent. Each task keeps a file open per route, so that it need not sort its
# messages by route before it writes them. Raw JSON records may repeat a member,
# of which the last counts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{checkpoint_root(spark)}/mutegate/{job}/{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` as a Parquet table in a fresh folder under the shared
    checkpoint folder and return it read back: the lineage is cut, and unlike
    an RDD checkpoint the plan runs once and the rows are stored columnar."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
