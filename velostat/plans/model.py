"""The warehouse after every accepted run, derived straight from the raw tables.

Each property is a lazy DataFrame. Nothing is written; ``velostat.plans.pipeline``
is the day-by-day load that writes the same tables to storage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.functions.columns import load_day
from velostat.plans import consolidate as C
from velostat.plans import star as S
from velostat.plans.feeds import STATION_FEEDS, StationFeed
from velostat.plans.runs import accepted_polls
from velostat.sources.tables import COMMUNE_ROWS, read_raw


class WarehouseModel:
    """Histories, dimensions and facts of a full replay of the raw polls."""

    def __init__(self, raws: dict[str, DataFrame]):
        self.raws = raws

    @cached_property
    def accepted(self) -> dict[str, DataFrame]:
        """The raw rows of runs that all three feeds answered."""
        return accepted_polls(self.raws)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "WarehouseModel":
        return cls(read_raw(spark, folder))

    @cached_property
    def latest_day(self) -> WarehouseModel:
        """The same warehouse with the readings of the last load day only.

        The day filter applies to the raw rows, so no earlier reading is
        shuffled. City names still resolve from all days of the register.
        """
        day = self.latest_station_day
        one = WarehouseModel(self.raws)
        one.accepted = {name: rows if name == COMMUNE_ROWS
                        else rows.where(F.col("fetched_at") >= day.cast("timestamp_ntz"))
                        for name, rows in self.accepted.items()}
        one.latest_station_day = day
        return one

    @property
    def commune_rows(self) -> DataFrame:
        return self.accepted[COMMUNE_ROWS]

    @cached_property
    def city_history(self) -> DataFrame:
        return C.city_history(self.commune_rows)

    @cached_property
    def city_code_lookup(self) -> DataFrame:
        return C.city_code_lookup(self.city_history)

    @cached_property
    def day_records(self) -> DataFrame:
        """One record per station and load day (both feeds)."""
        return C.day_records(self.accepted, self.city_history)

    @cached_property
    def day_readings(self) -> DataFrame:
        """As ``day_records``, but without resolving city names."""
        return C.day_records(self.accepted, None)

    @cached_property
    def poll_records(self) -> DataFrame:
        """One record per station and poll (both feeds), city codes resolved."""
        parts = [C.feed_batches(self.accepted[f.table], f, self.city_history) for f in STATION_FEEDS]
        return parts[0].unionByName(parts[1])

    def station_batch(self, feed: StationFeed) -> DataFrame:
        """Station records of every poll of a feed, accepted or not."""
        return C.station_batch(C.feed_batches(self.raws[feed.table], feed, self.city_history))

    def statement_batch(self, feed: StationFeed) -> DataFrame:
        """Readings of every poll of a feed, accepted or not."""
        return C.statement_batch(C.poll_records(self.raws[feed.table], feed))

    @cached_property
    def latest_station_day(self):
        """Greatest load day of the station history, from the raw polls' dates alone."""
        days = [self.accepted[f.table].where(F.col(f.code).isNotNull()).select(F.max(load_day()))
                for f in STATION_FEEDS]
        return F.greatest(*[d.scalar() for d in days])

    @cached_property
    def station_history(self) -> DataFrame:
        return C.station_history_from(self.day_records)

    @cached_property
    def statement_history(self) -> DataFrame:
        return C.statement_history_from(self.day_readings)

    @cached_property
    def latest_stations(self) -> DataFrame:
        return self.latest_day.station_history

    @cached_property
    def dim_city(self) -> DataFrame:
        return S.dim_city(self.city_history)

    @cached_property
    def dim_station(self) -> DataFrame:
        return self.dated_dim_station.drop("set_on")

    @cached_property
    def dated_dim_station(self) -> DataFrame:
        """The station dimension with the load day of its values."""
        return C.latest_records(self.accepted)

    @cached_property
    def run_day(self):
        """The latest accepted run's day; the register has rows of every such run."""
        return self.commune_rows.select(F.max(load_day())).scalar()

    @cached_property
    def fact_statement(self) -> DataFrame:
        return S.fact_statement(self.latest_day.day_records, self.city_history, self.run_day)

    @cached_property
    def fact(self) -> DataFrame:
        """The fact table after every run (insert-or-replace per run)."""
        return S.fact_over_runs(self.poll_records, self.commune_rows)
