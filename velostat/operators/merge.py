"""Insert-or-replace by key for Parquet tables, which have no MERGE."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``new`` plus the rows of ``old`` whose key ``new`` does not carry.

    Nothing is deleted: keys absent from ``new`` keep their old row, and a
    NULL in a new row overwrites the old value.
    """
    kept = old.join(new.select(*keys).distinct(), list(keys), "left_anti")
    return kept.select(*old.columns).unionByName(new.select(*old.columns))


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that are NULL in any part or occur more than once."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(null_key | (F.col("rows") > 1))
