"""Versioned tables on plain Parquet.

Parquet folders have no UPDATE, DELETE or atomic replace, and a path being
read must never be overwritten.  A store therefore writes every new state of
a table to a fresh folder and publishes it by appending one row to a commit
log, itself a small Parquet table.  Several tables written together (live and
history, headers and lines) are published by a single log append, so readers
see all of them or none.  A version whose write failed is never in the log
and stays invisible.  Assumes one writer per store.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITTER_OPTION = "mapreduce.fileoutputcommitter.algorithm.version"

LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("mode", T.StringType()),
])
REPLACE, APPEND = "replace", "append"


class TableStore:
    """Tables kept as immutable versions under ``root`` with a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log_path = os.path.join(root, "_commits")
        self._known: list | None = None

    # -- reading -----------------------------------------------------------
    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def _all_commits(self) -> list:
        # One row per committed folder: a short list, read once on the
        # driver and refreshed after each commit made through this store.
        if self._known is None:
            log = self._log()
            self._known = [] if log is None else log.orderBy("committed_at", "version").collect()
        return self._known

    def _commits(self, table: str, tag: str | None) -> list:
        return [row for row in self._all_commits()
                if row["table_name"] == table and (tag is None or row["tag"] == tag)]

    def paths(self, table: str, tag: str | None = None) -> list[str]:
        """Folders of the current version: the latest replacing commit and
        every append after it."""
        current: list[str] = []
        for row in self._commits(table, tag):
            if row["mode"] == APPEND:
                current.append(row["path"])
            else:
                current = [row["path"]]
        return current

    def find(self, table: str, tag: str | None = None) -> str | None:
        """Folder of the latest replacing commit of ``table`` (with ``tag``)."""
        found = self.paths(table, tag)
        return found[0] if found else None

    def read(self, table: str, tag: str | None = None) -> DataFrame:
        found = self.paths(table, tag)
        if not found:
            raise FileNotFoundError(f"no committed version of {table!r}" + (f" tagged {tag!r}" if tag else ""))
        # Each folder is its own root (partitioned folders cannot be read as
        # one path list), so folders are read separately and unioned.
        frames = [self.spark.read.parquet(path) for path in found]
        out = frames[0]
        for more in frames[1:]:
            out = out.unionByName(more, allowMissingColumns=True)
        return out

    # -- writing -----------------------------------------------------------
    def write_together(self, frames: Mapping[str, DataFrame], tag: str | None = None,
                       partition_by: Mapping[str, list[str]] | None = None,
                       spread_by: Mapping[str, list[str]] | None = None, mode: str = REPLACE,
                       modes: Mapping[str, str] | None = None) -> str:
        """Write each frame to a new folder, then publish all in one commit.

        ``modes`` says per table whether its folder replaces the current
        version or is appended to it (``mode`` is the default).

        A partitioned table is first range-partitioned on its partition
        columns, then ``spread_by`` columns, so each task writes a contiguous
        run of partition values (few files) while one hot value can still
        span several tasks.
        """
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        entries = []
        for table, df in frames.items():
            path = os.path.join(self.root, table, version)
            # Files become visible through the commit log, not the folder, so
            # tasks may move their files in place (no serial job-commit renames).
            writer = df.write.mode("errorifexists").option(COMMITTER_OPTION, "2")
            cols = (partition_by or {}).get(table)
            if cols:
                spread = (spread_by or {}).get(table, [])
                writer = df.repartitionByRange(*[F.col(c) for c in cols + spread]) \
                    .write.mode("errorifexists").option(COMMITTER_OPTION, "2").partitionBy(*cols)
            writer.parquet(path)
            entries.append((table, version, path, tag, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                            (modes or {}).get(table, mode)))
        self._commit(entries)
        return version

    def publish_again(self, table: str, tag: str) -> None:
        """Make the version tagged ``tag`` the newest one; its folders are shared, not copied."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self._commit([(table, f"{now:%Y%m%dT%H%M%S%f}-{number:04d}", path, None, now, APPEND if number else REPLACE)
                      for number, path in enumerate(self.paths(table, tag))])

    def _commit(self, entries: list[tuple]) -> None:
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self._known = None

    def append(self, table: str, rows: DataFrame, tag: str | None = None) -> str:
        """Add ``rows`` to the current version of ``table`` (or start it)."""
        return self.write_together({table: rows}, tag, mode=APPEND)

    def compact(self, table: str, partition_by: list[str] | None = None) -> str:
        """Rewrite the current version (base plus appended folders) as one
        folder, so reads stop growing with the number of appends."""
        return self.write(table, self.read(table), partition_by=partition_by)

    def write(self, table: str, df: DataFrame, tag: str | None = None,
              partition_by: list[str] | None = None, spread_by: list[str] | None = None) -> str:
        return self.write_together({table: df}, tag, {table: partition_by} if partition_by else None,
                                   {table: spread_by} if spread_by else None)
