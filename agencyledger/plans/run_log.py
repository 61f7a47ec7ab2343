"""Checks on the month-end runs and on what processes wrote to their log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agencyledger.operators.dense_ids import number_rows
from agencyledger.plans.lookups import PAY_STAGES, PIPELINE_RUN, SUCCESSFUL

POST, FINALIZE = "Post", "Finalize"


def check_run_order(pay_runs: DataFrame) -> DataFrame:
    """Successful runs that broke the order pay, post, finalise.

    Within a period and processing unit a post must come directly after a pay
    run and a finalisation directly after a post; ``missing`` names the stage
    that should have come before.  Pay runs may come at any time.  Each run
    meets the one numbered before it in a join, so no unit's runs need to fit
    in one task.
    """
    runs = pay_runs.where((F.col("command") == PIPELINE_RUN) & (F.col("status") == SUCCESSFUL)
                          & F.col("stage").isin(*PAY_STAGES, POST, FINALIZE))
    where = ["period_id", "processing_unit"]
    numbered = number_rows(runs.select(*where, "run_id", "stage", "started_at"), [*where, "started_at", "run_id"], "place")
    before = numbered.select(*where, (F.col("place") + 1).alias("place"), F.col("run_id").alias("previous_run_id"),
                             F.col("stage").alias("previous_stage"))
    followed = numbered.join(before, [*where, "place"], "left")
    missing = F.when((F.col("stage") == POST) & ~F.coalesce(F.col("previous_stage").isin(*PAY_STAGES), F.lit(False)), "Pay") \
        .when((F.col("stage") == FINALIZE) & ~F.col("previous_stage").eqNullSafe(F.lit(POST)), POST)
    return followed.withColumn("missing", missing).where("missing IS NOT NULL").select(
        "run_id", *where, "stage", "started_at", "previous_run_id", "previous_stage", "missing")


def new_log_messages(log: DataFrame, since) -> DataFrame:
    """Kinds of messages that a process first wrote at or after ``since``.

    ``log`` has ``process``, ``logged_at``, ``level`` and ``message``.
    Messages are alike when they differ only in blanks and in words that hold
    a digit, which ``pattern`` shows as ``*``.
    """
    words = F.filter(F.split("message", r"\s+"), lambda word: word != "")
    pattern = F.array_join(F.transform(words, lambda w: F.when(w.rlike("[0-9]"), "*").otherwise(w)), " ")
    return log.groupBy("process", pattern.alias("pattern")).agg(
        F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"), F.count("*").alias("occurrences"),
        F.count_if(F.col("level") == "error").alias("errors")).where(F.col("first_at") >= F.lit(since))
