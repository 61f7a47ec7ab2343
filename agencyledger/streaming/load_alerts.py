"""Alerts on days whose files are not complete at their deadline.

Time passes only through the events themselves: a day is judged once an event
later than its deadline has been seen.  Until then its file names are kept in
the stream's state, with a timer at the deadline.  When a day is judged its
state is dropped and the verdict is added to the output, which also tells that
a day seen again afterwards needs no second verdict.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from agencyledger.session import ship_package
from agencyledger.sources.schemas import FILE_ARRIVALS

EXPECTED_FILES = 5
DEADLINE_HOURS = 36  # noon of the day after
JUDGED = "unit string, day date, files array<string>"


def _watch(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Collect a day's files until its deadline has passed, then give them once."""
    files = set(json.loads(state.get[0])) if state.exists else set()
    passed = state.hasTimedOut
    if not passed:
        for events in batches:
            files.update(events.loc[events["in_time"], "file_name"].dropna())
            passed = passed or not events["in_time"].all()
            due = int(events["due"].iloc[0])
    if passed:
        if state.exists:
            state.remove()
        yield pd.DataFrame({"unit": [key[0]], "day": [key[1]], "files": [sorted(files)]})
    else:
        state.update((json.dumps(sorted(files)),))
        # The watermark stays a millisecond behind the latest event.
        state.setTimeoutTimestamp(due - 1)


def watch_deadlines(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                    deadline_hours: int = DEADLINE_HOURS, files_per_trigger: int | None = None) -> None:
    """Judge every day whose deadline has passed, by the events now under ``source_dir``.

    Files hold events in order of ``arrived_at``.  Open days wait in
    ``checkpoint_dir`` for the next call; judged days are added to
    ``output_dir``, each once, however the events are cut into batches and
    however often a batch is run again.
    """
    ship_package(spark)
    reader = spark.readStream.schema(FILE_ARRIVALS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    arrived = F.col("arrived_at").cast("timestamp")
    deadline = F.col("day").cast("timestamp") + F.expr(f"INTERVAL {deadline_hours} HOURS")
    # Timers count milliseconds, so an event counts from the end of its own.
    reached = F.timestamp_millis(F.ceil(F.unix_micros(arrived) / 1000))
    events = reader.parquet(source_dir).select(
        "unit", "day", "file_name", (arrived <= deadline).alias("in_time"), F.unix_millis(deadline).alias("due"),
        reached.alias("reached")).withWatermark("reached", "1 millisecond")
    judged = events.groupBy("unit", "day").applyInPandasWithState(
        _watch, JUDGED, "files string", "append", GroupStateTimeout.EventTimeTimeout)
    spark.createDataFrame([], JUDGED).write.mode("append").parquet(output_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        known = batch.sparkSession.read.schema(JUDGED).parquet(output_dir)
        batch.join(known, ["unit", "day"], "left_anti").write.mode("append").parquet(output_dir)

    judged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir) \
        .trigger(availableNow=True).start().awaitTermination()


def read_alerts(spark: SparkSession, output_dir: str, deadline_hours: int = DEADLINE_HOURS) -> DataFrame:
    """Judged days on which fewer than ``EXPECTED_FILES`` files had come in time."""
    deadline = F.col("day").cast("timestamp_ntz") + F.expr(f"INTERVAL {deadline_hours} HOURS")
    return spark.read.schema(JUDGED).parquet(output_dir).where(F.size("files") < EXPECTED_FILES).select(
        "unit", "day", deadline.alias("deadline"), F.size("files").alias("file_count"), "files")
