"""One mailbox per receiver.

The mailboxes form one table, sorted by receiver over all its files. Each file
holds a narrow range of receivers, and says so in its statistics, so a receiver's
mailbox is read without opening most of the table. A receiver with very much mail
has several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutegate.operators.ordering import with_running
from mutegate.plans.jobs import read_inbox
from mutegate.session import materialize, work_dir

ROWS_PER_FILE = 500_000
LEAST_FILES = 16


def mailboxes(inbox: DataFrame) -> DataFrame:
    """``receiver, pos, seq, sender, content`` of all delivered messages with a
    receiver: ``pos`` counts a receiver's messages from 1 in ``seq`` order."""
    mail = inbox.where(F.col("receiver").isNotNull()).withColumn("one", F.lit(1).cast("long"))
    # Counted without the texts, which are moved only once, to their file.
    counted = with_running(mail.select("receiver", "seq", "one"), ["receiver"], ["seq"], "one", "sum", "pos", True)
    return mail.join(counted.select("seq", F.col("pos").cast("long").alias("pos")), "seq").select(
        "receiver", "pos", "seq", "sender", "content"
    )


def write_mailboxes(inbox: DataFrame, out_dir: str) -> DataFrame:
    """Write ``mailboxes`` and ``without_receiver``, the delivered messages that
    belong to nobody, under ``out_dir``; return the mailboxes. To open one, filter
    by ``receiver``."""
    spark = inbox.sparkSession
    inbox = materialize(inbox, "inbox")
    files = max(LEAST_FILES, -(-inbox.count() // ROWS_PER_FILE))
    placed = mailboxes(inbox).repartitionByRange(files, "receiver", "pos").sortWithinPartitions("receiver", "pos")
    placed.write.mode("overwrite").parquet(f"{out_dir}/mailboxes")
    inbox.where(F.col("receiver").isNull()).write.mode("overwrite").parquet(f"{out_dir}/without_receiver")
    return spark.read.schema(placed.schema).parquet(f"{out_dir}/mailboxes")


def build_mailboxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moderate all messages and deliver them into one mailbox per receiver."""
    return write_mailboxes(read_inbox(spark, tables_dir), work_dir(spark, "mailboxes"))
