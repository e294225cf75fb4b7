"""The star schema: city and station dimensions and the availability fact.

Dimensions hold, per entity, its row at the latest load day that carried it
(type 1, never deleted). The fact holds one row per reading that reaches a
known city, stamped with the day of the run that produced it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat.functions.columns import load_day, valid_city_code
from velostat.operators.latest import latest_per_key
from velostat.plans.consolidate import DIM_CITY_COLUMNS, DIM_STATION_COLUMNS, latest_day, with_polls_after

FACT_COLUMNS = ("station_id", "city_id", "bicycle_docks_available", "bicycle_available",
                "last_statement_date", "created_date")


def dated_dimension(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per id, ``columns`` from its newest history row, and that row's day as ``set_on``."""
    return latest_per_key(history.select(*columns, F.col("created_date").alias("set_on")), ["id"], F.col("set_on"))


def dim_city(city_hist: DataFrame) -> DataFrame:
    """Per commune id, name and population from its newest history row."""
    return dated_dimension(city_hist, DIM_CITY_COLUMNS).drop("set_on")


def dim_station(station_hist: DataFrame) -> DataFrame:
    """Per station id, its descriptive columns from its newest history row."""
    return dated_dimension(station_hist, DIM_STATION_COLUMNS).drop("set_on")


def dim_station_as_of(station_hist: DataFrame, day: str) -> DataFrame:
    """The station dimension as it stood after load day ``day``."""
    return dim_station(station_hist.where(F.col("created_date") <= F.lit(day).cast("date")))


def _fact_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("id").alias("station_id"),
        F.col("city_code").alias("city_id"),
        "bicycle_docks_available",
        "bicycle_available",
        F.col("last_statement_date").cast("timestamp_ntz").alias("last_statement_date"),
        "created_date",
    )


def fact_statement(records: DataFrame, city_hist: DataFrame, run_day) -> DataFrame:
    """Facts of the latest load from the final histories.

    ``records`` holds both histories (statement and station rows of one key
    come from one raw record, so their join is the identity); each table is
    cut at its own greatest day, then joined to the cities of the city
    history's greatest day. ``run_day`` is the date stamped on the rows.
    """
    latest = latest_day(records).where(valid_city_code("city_code"))
    cities = latest_day(city_hist).select(F.col("id").alias("_city"))
    joined = latest.join(cities, latest["city_code"] == cities["_city"], "inner")
    return _fact_columns(joined).withColumn("created_date", F.lit(run_day).cast("date"))


def register_days(commune_rows: DataFrame) -> DataFrame:
    """The load days of the register, numbered through, each with its first poll; one row per day."""
    days = commune_rows.groupBy(load_day().alias("_day")).agg(F.min("fetched_at").alias("_first_poll"))
    return days.withColumn("_number", F.row_number().over(Window.orderBy("_day")))


def city_listings(commune_rows: DataFrame, days: DataFrame) -> DataFrame:
    """The spans of load days on which the register lists each commune code.

    ``_late`` is when it first appears on a day whose first poll lacks it;
    such a day is a span of its own. All other days in a row are one span, so
    there are few rows per commune, however many days are loaded.
    """
    listed = (commune_rows.groupBy(F.col("code").alias("_city"), load_day().alias("_day"))
              .agg(F.min("fetched_at").alias("_listed_at")).join(F.broadcast(days), "_day")
              .withColumn("_late", F.when(F.col("_listed_at") > F.col("_first_poll"), F.col("_listed_at"))))
    alike = Window.partitionBy("_city", "_late").orderBy("_number")
    return (listed.withColumn("_span", F.col("_number") - F.row_number().over(alike))
            .groupBy("_city", "_late", "_span").agg(F.min("_day").alias("_from"), F.max("_day").alias("_to"))
            .drop("_span"))


def fact_over_runs(poll_recs: DataFrame, commune_rows: DataFrame) -> DataFrame:
    """The fact table after applying every run in time order."""
    return sourced_facts(poll_recs, commune_rows).select(*FACT_COLUMNS)


def sourced_facts(poll_recs: DataFrame, commune_rows: DataFrame) -> DataFrame:
    """The fact table after every run, computed at once, with the poll (``fetched_at``) each row is from.

    A run at time t writes, for each station in the day's statement history,
    a fact row when the station's current record names a city that the
    register has listed that day by t; it replaces the row with the same
    (station, city, day). A station's record from poll p stays current until
    its next poll that day, so it produces a row exactly when its city was
    first listed that day before that next poll (or at all, for the day's
    last poll carrying it). The surviving row per key is the one from the
    latest such poll. The later a poll, the later its next one: so if any poll
    gives a row for a key, the last poll with that key does, and only that one
    is looked at. Only accepted runs may be passed: they carry all three
    feeds, so each history's greatest day during a run is the run's day.
    """
    # The next poll ends a record's time also where that poll names no valid city.
    compared = poll_recs if "last_in_city" in poll_recs.columns else with_polls_after(poll_recs, "id")
    staged = compared.where(F.col("last_in_city") & valid_city_code("city_code"))
    # Both sides of the register are small: the records stay where they are.
    days = register_days(commune_rows)
    listed = F.broadcast(city_listings(commune_rows, days))
    joined = (staged.join(listed, (staged["city_code"] == listed["_city"])
                          & staged["created_date"].between(listed["_from"], listed["_to"]))
              .join(F.broadcast(days.select("_day", "_first_poll")), F.col("created_date") == F.col("_day")))
    emitted = joined.where(F.col("next_poll").isNull()
                           | (F.coalesce("_late", "_first_poll") < F.col("next_poll")))
    return emitted.select(
        F.col("id").alias("station_id"),
        F.col("city_code").alias("city_id"),
        "bicycle_docks_available",
        "bicycle_available",
        F.col("last_statement_date").cast("timestamp_ntz").alias("last_statement_date"),
        "created_date",
        "fetched_at",
    )
