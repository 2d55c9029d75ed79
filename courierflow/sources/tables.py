"""Typed scans of the snapshot tables and logs.

A data folder holds one Parquet file (or folder of files) per table, named
``<table>.parquet``. Every scan uses the declared schema, so a renamed or
retyped column fails fast instead of silently changing a result, and Catalyst
can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courierflow.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema from Parquet, JSON or CSV."""
    schema = TABLE_SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.json(path)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).couriers``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, name, table_path(self.data_dir, name))
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
