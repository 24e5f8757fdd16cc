"""Bounded samples of documents that classifiers are fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows, or all if there are fewer; the same ones for the same rows."""
    parts = -(-rows.count() // most)
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(max(1, parts))) == 0)
