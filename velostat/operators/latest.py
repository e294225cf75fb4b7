"""Keep one row per key: the greatest by a sort key.

Built on ``groupBy().agg(max_by(...))`` rather than a window: ``max_by`` is a
declarative aggregate, so Spark combines it map-side before the shuffle. A key
that holds a large share of the rows (a depot repeated in every poll) is then
reduced to one row per map task instead of landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` value.

    ``order`` must never be NULL (build it with a struct); ties between rows
    that are equal on ``order`` and differ elsewhere are broken arbitrarily, so
    callers put every column that matters into ``order``.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    picked = (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), order).alias("_row"))
    )
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)
