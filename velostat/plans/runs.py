"""Which runs of the daily load count.

A run is one poll time over the commune register and both station feeds. It is
accepted only if all three have a row for it; of any other run nothing is
used, and later runs load as usual.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.sources.tables import POLL_TABLES


def accepted_runs(raws: dict[str, DataFrame]) -> DataFrame:
    """``fetched_at`` of every run that all three feeds answered."""
    seen = None
    for table in POLL_TABLES:
        times = raws[table].groupBy("fetched_at").agg(F.lit(table).alias("feed"))
        seen = times if seen is None else seen.unionByName(times)
    return (seen.groupBy("fetched_at").agg(F.count(F.lit(1)).alias("_feeds"))
            .where(F.col("_feeds") == len(POLL_TABLES)).select("fetched_at"))


def accepted_polls(raws: dict[str, DataFrame], withdrawn: Collection = ()) -> dict[str, DataFrame]:
    """The rows of accepted runs, without the runs that were ``withdrawn``.

    The list of runs holds one time per poll, however many stations a poll
    has: a poll a minute for ten years makes 40 MB. So it is broadcast.
    """
    if withdrawn:
        times = [F.lit(run.isoformat()).cast("timestamp_ntz") for run in withdrawn]
        raws = {name: raws[name].where(~F.col("fetched_at").isin(*times)) for name in POLL_TABLES}
    runs = F.broadcast(accepted_runs(raws))
    return {name: raws[name].join(runs, "fetched_at", "left_semi").select(*raws[name].columns)
            for name in POLL_TABLES}
