"""Readers for the domain tables, always with their declared schema."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from agencyledger.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in folder ``base`` (one Parquet dataset each)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base`` with its declared schema.

    Column selection and filters applied afterwards reach the Parquet scan
    (``ReadSchema`` / ``PushedFilters`` in the plan).
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).credits`` is the credits table."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    @cached_property
    def names(self) -> list[str]:
        return sorted(SCHEMAS)
