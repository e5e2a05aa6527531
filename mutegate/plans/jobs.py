"""Moderation jobs over a folder of tables.

Each job reads the service's tables from ``tables_dir``, runs a plan, writes
its outputs to a fresh folder under the shared checkpoint folder and returns
the main output as a DataFrame read back from what it wrote. Outputs:

- ``run_moderation``: the blocked table (unmasked), the delivered table
  (masked) and the quarantine of invalid messages with their reason, all
  from one pass (one folder per route);
- ``run_block_stage`` / ``run_mask_stage``: the two moderation stages run
  apart, the mask stage reading the unblocked table the block stage wrote.

``on_error="fail"`` (the default of ``run_moderation``) stops the job at the
first invalid message; ``"divert"`` writes
invalid messages to the quarantine and goes on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mutegate.functions.text import DEFAULT_MASK
from mutegate.operators.blocking import AS_OF, SNAPSHOT
from mutegate.plans.moderate import (
    ROUTE_BLOCKED,
    ROUTE_DELIVERED,
    ROUTE_INVALID,
    moderate_routed,
)
from mutegate.plans.stages import ROUTE_UNBLOCKED, block_stage, mask_stage
from mutegate.session import work_dir
from mutegate.sources import tables
from mutegate.sources.sinks import read_route, write_routed

MESSAGE_COLUMNS = ["seq", "key", "sender", "receiver", "content", "blocked", "sent_at"]

ON_ERROR = ("fail", "divert")


@dataclass
class ModerationRun:
    """Where one moderation run wrote its tables, and their schema."""

    path: str
    schema: T.StructType

    def table(self, spark: SparkSession, route: str) -> DataFrame:
        return read_route(spark, self.path, route, self.schema)


def fail_on_invalid(routed: DataFrame) -> DataFrame:
    """Make the plan raise at the first invalid message it meets."""
    err = F.raise_error(F.concat(F.lit("invalid message seq="), F.col("seq").cast("string"), F.lit(": "), F.col("reason")))
    return routed.withColumn("reason", F.when(F.col("route") == ROUTE_INVALID, err).otherwise(F.col("reason")))


def _check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")


def run_moderation(
    spark: SparkSession,
    messages: DataFrame,
    block_updates: DataFrame,
    word_updates: DataFrame,
    out_dir: str,
    timing: str = AS_OF,
    lift: bool = False,
    mask: str = DEFAULT_MASK,
    on_error: str = "fail",
) -> ModerationRun:
    """Moderate and write the blocked, delivered and quarantine tables."""
    _check_on_error(on_error)
    routed = moderate_routed(messages, block_updates, word_updates, timing, lift, mask)
    if on_error == "fail":
        routed = fail_on_invalid(routed)
    write_routed(routed, out_dir)
    return ModerationRun(out_dir, routed.schema)


def moderate_folder(
    spark: SparkSession,
    tables_dir: str,
    timing: str = AS_OF,
    lift: bool = False,
    mask: str = DEFAULT_MASK,
) -> ModerationRun:
    """Moderate the tables of ``tables_dir`` (invalid messages diverted)."""
    return run_moderation(
        spark,
        tables.messages(spark, tables_dir),
        tables.block_updates(spark, tables_dir),
        tables.word_updates(spark, tables_dir),
        work_dir(spark, "moderate"),
        timing,
        lift,
        mask,
        on_error="divert",
    )


def _valid_messages(spark: SparkSession, run: ModerationRun) -> DataFrame:
    cols = [c for c in MESSAGE_COLUMNS if c in run.schema.fieldNames()]
    return run.table(spark, ROUTE_BLOCKED).unionByName(run.table(spark, ROUTE_DELIVERED)).select(*cols)


def moderate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: rules count from their arrival, lifts ignored, mask ``***``."""
    return _valid_messages(spark, moderate_folder(spark, tables_dir))


def moderate_messages_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message against the final rules, lifts ignored."""
    return _valid_messages(spark, moderate_folder(spark, tables_dir, timing=SNAPSHOT))


def moderate_messages_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules count from their arrival; the latest flag of a word decides."""
    return _valid_messages(spark, moderate_folder(spark, tables_dir, lift=True))


def moderate_messages_snapshot_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final rules; the last flag of each word decides."""
    return _valid_messages(spark, moderate_folder(spark, tables_dir, timing=SNAPSHOT, lift=True))


def moderate_messages_bracket_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship with the mask ``[X]`` for receivers that render ``***``."""
    return _valid_messages(spark, moderate_folder(spark, tables_dir, mask="[X]"))


def quarantine_invalid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, reason`` of the invalid messages (null sender, or null content on
    an unblocked message),
    written to the quarantine table while the valid ones are moderated."""
    run = moderate_folder(spark, tables_dir)
    return run.table(spark, ROUTE_INVALID).select("seq", "reason")


def run_block_stage(spark: SparkSession, messages: DataFrame, block_updates: DataFrame, out_dir: str) -> ModerationRun:
    """Write the blocked, unblocked and quarantine tables of the block stage."""
    routed = block_stage(messages, block_updates)
    write_routed(routed, out_dir)
    return ModerationRun(out_dir, routed.schema)


def run_mask_stage(
    spark: SparkSession, block_run: ModerationRun, word_updates: DataFrame, out_dir: str, mask: str = DEFAULT_MASK
) -> ModerationRun:
    """Read the unblocked table of a block stage run and write the processed
    table (and the quarantine of null-content messages)."""
    unblocked = block_run.table(spark, ROUTE_UNBLOCKED).drop("reason")
    routed = mask_stage(unblocked, word_updates, mask=mask)
    write_routed(routed, out_dir)
    return ModerationRun(out_dir, routed.schema)


def route_blocked_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block stage alone: the blocked and unblocked tables, content untouched."""
    run = run_block_stage(
        spark,
        tables.messages(spark, tables_dir),
        tables.block_updates(spark, tables_dir),
        work_dir(spark, "block_stage"),
    )
    return run.table(spark, ROUTE_BLOCKED).unionByName(run.table(spark, ROUTE_UNBLOCKED)).select(*MESSAGE_COLUMNS)


def mask_unblocked_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block stage, then the mask stage over the unblocked table it wrote."""
    block_run = run_block_stage(
        spark,
        tables.messages(spark, tables_dir),
        tables.block_updates(spark, tables_dir),
        work_dir(spark, "block_stage"),
    )
    mask_run = run_mask_stage(spark, block_run, tables.word_updates(spark, tables_dir), work_dir(spark, "mask_stage"))
    return mask_run.table(spark, ROUTE_DELIVERED).select(*MESSAGE_COLUMNS)


def inbox(processed: DataFrame) -> DataFrame:
    """What receivers read: ``seq, receiver, sender, content`` of each
    delivered message (``receiver`` is the message field, not the key)."""
    return processed.select("seq", "receiver", "sender", "content")


def read_inbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moderate, then read the whole processed table from its beginning."""
    run = moderate_folder(spark, tables_dir)
    return inbox(run.table(spark, ROUTE_DELIVERED))


# --- audit and completion check -------------------------------------------------

OUTCOME_BLOCKED = "blocked"
OUTCOME_MASKED = "masked"
OUTCOME_CLEAN = "clean"


def audit_rows(routed: DataFrame) -> DataFrame:
    """Per valid message: what moderation did, with content before and after."""
    outcome = (
        F.when(F.col("route") == ROUTE_BLOCKED, F.lit(OUTCOME_BLOCKED))
        .when(F.col("masks") > 0, F.lit(OUTCOME_MASKED))
        .otherwise(F.lit(OUTCOME_CLEAN))
    )
    return routed.where(F.col("route") != ROUTE_INVALID).select(
        "seq",
        "key",
        "sender",
        outcome.alias("outcome"),
        "content_before",
        F.col("content").alias("content_after"),
        F.col("masks"),
    )


def run_audit(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, dict]:
    """Write the audit rows (``out_dir/rows``) and the totals per outcome
    (``out_dir/totals``, one row) and return both.

    The totals are collected with ``observe`` during the same pass that
    writes the rows, so they always match the rows and cost no extra job.
    """
    routed = moderate_routed(
        tables.messages(spark, tables_dir),
        tables.block_updates(spark, tables_dir),
        tables.word_updates(spark, tables_dir),
    )
    rows = audit_rows(routed)
    obs = Observation("moderation_audit")
    observed = rows.observe(
        obs,
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("outcome") == OUTCOME_BLOCKED).alias(OUTCOME_BLOCKED),
        F.count_if(F.col("outcome") == OUTCOME_MASKED).alias(OUTCOME_MASKED),
        F.count_if(F.col("outcome") == OUTCOME_CLEAN).alias(OUTCOME_CLEAN),
        F.sum("masks").alias("masks"),
    )
    observed.write.mode("overwrite").parquet(f"{out_dir}/rows")
    totals = obs.get
    spark.createDataFrame([totals]).write.mode("overwrite").parquet(f"{out_dir}/totals")
    return spark.read.schema(rows.schema).parquet(f"{out_dir}/rows"), totals


def moderation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows of the flagship; totals are reported beside them."""
    rows, _totals = run_audit(spark, tables_dir, work_dir(spark, "audit"))
    return rows


def reconcile(routed: DataFrame) -> DataFrame:
    """One row: expected messages minus blocked and delivered ones that carry
    a key. Null-key and invalid messages are never counted, so ``done`` stays false when any exists."""
    keyed = F.col("key").isNotNull()
    agg = routed.agg(
        F.count(F.lit(1)).alias("expected"),
        F.count_if(keyed & (F.col("route") == ROUTE_BLOCKED)).alias("blocked"),
        F.count_if(keyed & (F.col("route") == ROUTE_DELIVERED)).alias("processed"),
    )
    remaining = F.col("expected") - F.col("blocked") - F.col("processed")
    return agg.select(
        F.col("expected").cast("long"),
        F.col("blocked").cast("long"),
        F.col("processed").cast("long"),
        remaining.cast("long").alias("remaining"),
        (remaining == 0).alias("done"),
    )


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The completion check of a moderation run over ``tables_dir``."""
    routed = moderate_routed(
        tables.messages(spark, tables_dir),
        tables.block_updates(spark, tables_dir),
        tables.word_updates(spark, tables_dir),
    )
    return reconcile(routed)
