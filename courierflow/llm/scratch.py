"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts the lineage, survives the loss of an executor, and is
smaller on disk than a checkpoint of rows because it is columnar.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from courierflow.session import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
