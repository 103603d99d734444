"""Intermediate tables in the shared folder, so that lost executors cost no finished work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chatlens.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared one and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
