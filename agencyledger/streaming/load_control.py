"""Daily load control: has every file of a feed unit's day arrived?

Each (unit, day) is a small state machine driven by load-control events in
arrival order:

* no row yet: a request of 1 (loading) or 3 (error) creates the row with
  that state, one file and the event's file name; other requests are ignored;
* a current state above the request ignores the event;
* in state 1 a NULL file name is ignored, a file name already listed sets
  state 3, and a new file name (whatever the request) is appended and
  counted; the day becomes 2 (all loaded) when exactly ``expected`` files
  are listed;
* in any other state the state becomes the request (so an error can move on
  to calculation).

The batch job computes the final state of every day with aggregates and
equi-joins (see :func:`load_readiness`).  The streaming job keeps the same
state per day across micro-batches and restarts with
``applyInPandasWithState``; a micro-batch bounds what one day's state
update sees.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from agencyledger.session import checkpoint_root, ship_package
from agencyledger.sources.schemas import FILE_ARRIVALS

# Files a feed unit delivers per day.
EXPECTED_FILES = 5
# Load-control states.
LOADING, ALL_LOADED, LOAD_ERROR = 1, 2, 3
# Requests that may create a day's row.
CREATING_REQUESTS = (LOADING, LOAD_ERROR)

DAY_STATE = T.StructType([
    T.StructField("unit", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("state", T.IntegerType()), T.StructField("file_count", T.IntegerType()),
    T.StructField("files", T.ArrayType(T.StringType())), T.StructField("last_arrival_id", T.LongType()),
])


def load_readiness(events: DataFrame, expected: int = EXPECTED_FILES) -> DataFrame:
    """Final state of every (unit, day) whose row was created.

    The event fold is decomposed into aggregates, so a day holding a large
    share of all events is combined map-side instead of being gathered in
    one task:

    * the creating event is the first request of 1 or 3;
    * while loading, only file events with a request of at least 1 count: the
      day leaves loading at its first repeated file (state 3) or at its
      ``expected``-th distinct file (state 2), whichever comes first; the
      ``expected``-th file is the day's (expected - 1)-th new file by first
      occurrence, a top-k limited before the shuffle;
    * afterwards the state only rises: it ends at the largest request seen,
      and the last applied event is the last one carrying that request.

    Only the files appended while loading are collected, at most
    ``expected`` names per day.
    """
    k = ["unit", "day"]
    ev = events.select(*k, F.col("arrival_id").alias("id"), F.col("file_name").alias("name"),
                       F.col("requested_state").alias("req"))
    created = ev.filter(F.col("req").isin(*CREATING_REQUESTS)).groupBy(*k) \
        .agg(F.min_by(F.struct("id", "name", "req"), F.col("id")).alias("c")) \
        .select(*k, F.col("c.id").alias("c_id"), F.col("c.name").alias("c_name"), F.col("c.req").alias("c_state"))
    # One row per day, read by every later step: computed once and cut from
    # the lineage in the shared checkpoint folder.
    checkpoint_root(events.sparkSession)
    created = created.checkpoint()

    loading = created.filter(F.col("c_state") == LOADING)
    files = ev.join(loading, k).filter((F.col("id") > F.col("c_id")) & F.col("name").isNotNull()
                                      & (F.col("req") >= LOADING))
    first_seen = files.groupBy(*k, "name").agg(F.min("id").alias("fo"))
    repeat = files.join(first_seen, k + ["name"]).filter(F.col("id") > F.col("fo")) \
        .groupBy(*k).agg(F.min("id").alias("repeat_at"))
    resent = files.filter(F.col("name") == F.col("c_name")).groupBy(*k).agg(F.min("id").alias("resent_at"))
    new_files = first_seen.join(loading.select(*k, "c_name"), k) \
        .filter(~F.col("name").eqNullSafe(F.col("c_name"))).select(*k, "name", "fo")
    # The (expected - 1)-th new file completes the day.  A row_number limit is
    # applied before the shuffle as well (window group limit), so each map
    # task sends at most that many files per day.
    rank = F.row_number().over(Window.partitionBy(*k).orderBy("fo"))
    nth = new_files.withColumn("__rank", rank).filter(F.col("__rank") <= expected - 1) \
        .filter(F.col("__rank") == expected - 1).select(*k, F.col("fo").alias("full_at"))

    dup = F.least(F.col("repeat_at"), F.col("resent_at"))
    ends = loading.join(repeat, k, "left").join(resent, k, "left").join(nth, k, "left") \
        .withColumn("exit_state", F.when(dup.isNotNull() & (F.col("full_at").isNull() | (dup < F.col("full_at"))),
                                         F.lit(LOAD_ERROR))
                    .when(F.col("full_at").isNotNull(), F.lit(ALL_LOADED)).otherwise(F.lit(LOADING))) \
        .withColumn("exit_at", F.when(F.col("exit_state") == LOAD_ERROR, dup)
                    .when(F.col("exit_state") == ALL_LOADED, F.col("full_at")))
    appended = new_files.join(ends.select(*k, "exit_at", "exit_state"), k).filter(
        F.col("exit_at").isNull() | (F.col("fo") < F.col("exit_at"))
        | ((F.col("exit_state") == ALL_LOADED) & (F.col("fo") == F.col("exit_at")))) \
        .groupBy(*k).agg(F.array_sort(F.collect_list(F.struct("fo", "name"))).alias("added"),
                         F.max("fo").alias("last_added"))
    loaded = ends.join(appended, k, "left").select(
        *k, F.col("exit_state").alias("state_after"), "exit_at",
        F.concat(F.array(F.col("c_name")), F.coalesce(F.col("added.name"), F.array().cast("array<string>")))
         .alias("files"),
        F.coalesce(F.col("exit_at"), F.col("last_added"), F.col("c_id")).alias("last_applied"))
    erroring = created.filter(F.col("c_state") == LOAD_ERROR).select(
        *k, F.col("c_state").alias("state_after"), F.col("c_id").alias("exit_at"),
        F.array(F.col("c_name")).alias("files"), F.col("c_id").alias("last_applied"))
    phase = loaded.unionByName(erroring).checkpoint()

    later = ev.join(phase.filter(F.col("exit_at").isNotNull()).select(*k, "exit_at", "state_after"), k) \
        .filter(F.col("id") > F.col("exit_at"))
    top = later.groupBy(*k).agg(F.max("req").alias("top_req"))
    final = phase.join(top, k, "left").withColumn(
        "state", F.greatest(F.col("state_after"), F.coalesce(F.col("top_req"), F.col("state_after"))))
    last_top = later.join(final.select(*k, "state"), k).filter(F.col("req") == F.col("state")) \
        .groupBy(*k).agg(F.max("id").alias("last_top"))
    return final.join(last_top, k, "left").select(
        *k, F.col("state").cast("int").alias("state"), F.size("files").cast("int").alias("file_count"), "files",
        F.coalesce(F.col("last_top"), F.col("last_applied")).alias("last_arrival_id"))


# -- streaming ---------------------------------------------------------------

_STATE = T.StructType([
    T.StructField("created", T.BooleanType()), T.StructField("state", T.IntegerType()),
    T.StructField("file_count", T.IntegerType()), T.StructField("files", T.StringType()),
    T.StructField("last_arrival_id", T.LongType()),
])

_OUTPUT = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("unit", T.StringType()),
    T.StructField("day", T.DateType()), T.StructField("state", T.IntegerType()),
    T.StructField("file_count", T.IntegerType()), T.StructField("files", T.ArrayType(T.StringType())),
    T.StructField("last_arrival_id", T.LongType()), T.StructField("arrival_id", T.LongType()),
])


def apply_event(day: dict, arrival_id: int, file_name, requested: int, expected: int = EXPECTED_FILES) -> None:
    """Apply one event to a day's state held in ``day`` (same rules as the
    batch fold); a small per-event helper for the streaming job."""
    if not day["created"]:
        if requested in CREATING_REQUESTS:
            day.update(created=True, state=requested, file_count=1, files=[file_name], last_arrival_id=arrival_id)
        return
    state = day["state"]
    if state > requested:
        return
    if state == LOADING:
        if file_name is None:
            return
        if file_name in day["files"]:
            day["state"] = LOAD_ERROR
        else:
            day["files"] = day["files"] + [file_name]
            day["file_count"] += 1
            day["state"] = ALL_LOADED if day["file_count"] == expected else LOADING
    else:
        day["state"] = requested
    day["last_arrival_id"] = arrival_id


def _track(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    unit, day_value = key
    if state.exists:
        created, st, count, files, last = state.get
        day = dict(created=created, state=st, file_count=count, files=json.loads(files),
                   last_arrival_id=last)
    else:
        day = dict(created=False, state=None, file_count=0, files=[], last_arrival_id=None)
    events = pd.concat(list(batches)).sort_values("arrival_id")
    rejected = []
    for row in events.itertuples(index=False):
        aid = int(row.arrival_id)
        if day["last_arrival_id"] is not None and aid <= day["last_arrival_id"]:
            rejected.append(aid)
            continue
        name = None if pd.isna(row.file_name) else row.file_name
        apply_event(day, aid, name, int(row.requested_state))
    state.update((day["created"], day["state"], day["file_count"], json.dumps(day["files"]),
                  day["last_arrival_id"]))
    rows = [("out_of_order", unit, day_value, None, None, None, None, aid) for aid in rejected]
    if day["created"]:
        rows.append(("state", unit, day_value, day["state"], day["file_count"], day["files"],
                     day["last_arrival_id"], None))
    yield pd.DataFrame(rows, columns=[f.name for f in _OUTPUT.fields])


def load_readiness_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                          files_per_trigger: int | None = None) -> None:
    """Process every file event now available under ``source_dir``, keeping
    per-day state in ``checkpoint_dir`` across runs.

    Each micro-batch appends the updated day states (and any out-of-order
    events, reported but not applied) to ``output_dir`` with its batch id;
    :func:`read_day_states` gives the current state of every day.  Rerunning
    on the same input applies nothing twice: the stream's checkpoint skips
    processed files, and events at or below the last one applied to a day are
    only reported.
    """
    ship_package(spark)
    reader = spark.readStream.schema(FILE_ARRIVALS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    events = reader.parquet(source_dir)
    tracked = events.groupBy("unit", "day").applyInPandasWithState(
        _track, _OUTPUT, _STATE, "append", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(output_dir)

    query = tracked.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir) \
        .trigger(availableNow=True).start()
    query.awaitTermination()


def read_day_states(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current state of every day: its row from the latest batch."""
    out = spark.read.parquet(output_dir)
    states = out.filter(F.col("kind") == "state")
    latest = states.groupBy("unit", "day").agg(F.max_by(F.struct(*[c for c in DAY_STATE.names
                                                                   if c not in ("unit", "day")]),
                                                        F.struct("batch_id", "last_arrival_id")).alias("s"))
    return latest.select("unit", "day", "s.*")


def read_out_of_order(spark: SparkSession, output_dir: str) -> DataFrame:
    """Events reported as out of order (not applied); a micro-batch run again
    after a failure reports the same events, which count once."""
    return spark.read.parquet(output_dir).filter(F.col("kind") == "out_of_order") \
        .select("unit", "day", "arrival_id", "batch_id").dropDuplicates(["unit", "day", "arrival_id", "batch_id"])
