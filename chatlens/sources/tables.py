"""Readers for the chat tables and the small word lists."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.sources.schemas import TABLE_SCHEMAS


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None,
               schema=None) -> DataFrame:
    """Full, lazy scan of a table at ``path`` in any Spark format.

    Connector formats (for example a wide-column store) pass through ``fmt``
    and ``options`` unchanged; files are read with the declared schema when
    one is given, so nothing is inferred from data.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the chat tables from ``base_dir`` with its declared schema."""
    return scan_table(spark, table_path(base_dir, name), "parquet", schema=TABLE_SCHEMAS.get(name))


def scan_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Project a subset of columns; Catalyst prunes the rest at the scan."""
    return df.select(*cols)


def normalize_words(col):
    """Trim, lowercase, read '_' as a space and collapse inner whitespace."""
    from chatlens.functions.text import WS_CLASS

    c = F.lower(F.regexp_replace(col, "_", " "))
    c = F.regexp_replace(c, f"[{WS_CLASS}]+", " ")
    return F.trim(c)


def load_stopwords(stopwords: DataFrame, col: str = "word") -> DataFrame:
    """Distinct, normalised stopwords; blank lines dropped."""
    words = stopwords.select(normalize_words(F.col(col)).alias("word"))
    return words.filter(F.col("word") != "").distinct()


def read_stopword_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stopwords from a UTF-8 text file, one per line, as a ``word`` column."""
    return spark.read.text(path).withColumnRenamed("value", "word")
