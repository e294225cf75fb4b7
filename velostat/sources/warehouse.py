"""The six warehouse tables, stored as Parquet under one root folder.

The histories and the fact are stored by ``created_date``, the dimensions
whole. A load writes everything it changes and then publishes it with one
marker (see ``velostat.sources.published``), so readers find the state before
the load or the one after it, and never a part of it. Beside the six tables
lie ``refused_runs``, ``quarantine`` and ``withdrawn_runs``.

Dimension rows also carry ``set_on``, the load day of their values, which
tells whether a day loaded late may replace them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.operators.merge import upsert
from velostat.sources.published import Changes, PublishedStore

CITY_HISTORY = "consolidate_city"
STATION_HISTORY = "consolidate_station"
STATEMENT_HISTORY = "consolidate_station_statement"
FACT = "fact_station_statement"
DIM_CITY = "dim_city"
DIM_STATION = "dim_station"
TABLES = (CITY_HISTORY, STATION_HISTORY, STATEMENT_HISTORY, DIM_CITY, DIM_STATION, FACT)

SCHEMAS = {
    CITY_HISTORY: T.StructType([
        T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("nb_inhabitants", T.IntegerType()),
        T.StructField("created_date", T.DateType())]),
    STATION_HISTORY: T.StructType([
        T.StructField("id", T.StringType()), T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()), T.StructField("city_name", T.StringType()),
        T.StructField("city_code", T.StringType()), T.StructField("address", T.StringType()),
        T.StructField("longitude", T.FloatType()), T.StructField("latitude", T.FloatType()),
        T.StructField("status", T.StringType()), T.StructField("created_date", T.DateType()),
        T.StructField("capacitty", T.IntegerType())]),
    STATEMENT_HISTORY: T.StructType([
        T.StructField("station_id", T.StringType()),
        T.StructField("bicycle_docks_available", T.IntegerType()),
        T.StructField("bicycle_available", T.IntegerType()),
        T.StructField("last_statement_date", T.DateType()),
        T.StructField("created_date", T.DateType())]),
    FACT: T.StructType([
        T.StructField("station_id", T.StringType()), T.StructField("city_id", T.StringType()),
        T.StructField("bicycle_docks_available", T.IntegerType()),
        T.StructField("bicycle_available", T.IntegerType()),
        T.StructField("last_statement_date", T.TimestampNTZType()),
        T.StructField("created_date", T.DateType())]),
    DIM_CITY: T.StructType([
        T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("nb_inhabitants", T.IntegerType())]),
    DIM_STATION: T.StructType([
        T.StructField("id", T.StringType()), T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()), T.StructField("address", T.StringType()),
        T.StructField("longitude", T.FloatType()), T.StructField("latitude", T.FloatType()),
        T.StructField("status", T.StringType()), T.StructField("capacitty", T.IntegerType())]),
}

REFUSED_RUNS = "refused_runs"
QUARANTINE = "quarantine"
WITHDRAWN_RUNS = "withdrawn_runs"
LOADED = "loaded"
WITHDRAWN_SCHEMA = T.StructType([T.StructField("fetched_at", T.TimestampNTZType())])

KEYS = {
    CITY_HISTORY: ("id", "created_date"),
    STATION_HISTORY: ("id", "created_date"),
    STATEMENT_HISTORY: ("station_id", "created_date"),
    FACT: ("station_id", "city_id", "created_date"),
    DIM_CITY: ("id",),
    DIM_STATION: ("id",),
}

HISTORY_TABLES = (CITY_HISTORY, STATION_HISTORY, STATEMENT_HISTORY, FACT)
DIMENSIONS = {DIM_CITY: CITY_HISTORY, DIM_STATION: STATION_HISTORY}


def day_part(day: dt.date) -> str:
    return f"created_date={day}"


def dated(table: str) -> T.StructType:
    """The schema of a stored dimension: its columns and the load day of its values."""
    return T.StructType([*SCHEMAS[table].fields, T.StructField("set_on", T.DateType())])


class Warehouse(PublishedStore):
    """The six tables of one warehouse root, as of one version."""

    def at(self, version: int) -> Warehouse:
        """The same warehouse as it stood after publishing ``version``."""
        return Warehouse(self.spark, self.root, version)

    def loaded_days(self) -> list[dt.date]:
        """Days whose polls were loaded or refused, oldest first."""
        return sorted(dt.date.fromisoformat(part.partition("=")[2]) for part in self.parts(LOADED))

    def history(self, table: str, days: Iterable[dt.date] | None = None) -> DataFrame:
        """A table stored by day, or only ``days`` of it."""
        return self.read_parts(table, SCHEMAS[table], None if days is None else {day_part(d) for d in days})

    def dated_dimension(self, table: str) -> DataFrame:
        return self.read_parts(table, dated(table))

    def table(self, table: str) -> DataFrame:
        """Any of the six tables."""
        if table in DIMENSIONS:
            return self.dated_dimension(table).drop("set_on")
        return self.history(table)

    def withdrawn_runs(self) -> list[dt.datetime]:
        """Runs taken back; people name them one by one, so the list is short."""
        return [row["fetched_at"] for row in self.read_parts(WITHDRAWN_RUNS, WITHDRAWN_SCHEMA).collect()]

    def stage_days(self, table: str, rows: DataFrame, by_day: bool = False) -> dict[str, str]:
        """Write rows of a table stored by day, unseen until published.

        The rows of each day are first brought together, unless ``by_day``
        says that they lie so already.
        """
        rows = rows.select(*SCHEMAS[table].fieldNames())
        return self.stage(table, rows if by_day else rows.hint("rebalance", "created_date"), ["created_date"])

    def insert_or_replace(self, table: str, rows: DataFrame, by_day: bool = False) -> DataFrame:
        """Insert ``rows``, or replace those with the same key; nothing is deleted. Returns the table.

        Of a table stored by day, only the days that ``rows`` touches are
        rewritten. Dimension rows carry their ``set_on``. ``by_day`` is as in
        ``stage_days``.
        """
        schema, by = (dated(table), []) if table in DIMENSIONS else (SCHEMAS[table], ["created_date"])
        rows = rows.select(*schema.fieldNames())
        self.merge(table, rows if by_day else rows.hint("rebalance", *by), by,
                   lambda old, new: upsert(old, new, KEYS[table]))
        return self.table(table)

    def staged(self, table: str, places: dict[str, str], parts: Collection[str] | None = None) -> DataFrame:
        """Rows that ``stage_days`` wrote, before anybody else can read them."""
        return self.read_parts(table, SCHEMAS[table], parts, places)

    def changed_days(self, table: str, other: Warehouse) -> set[str]:
        """The partitions of ``table`` that differ between two versions of one warehouse."""
        mine, theirs = self.parts(table), other.parts(table)
        return {part for part in mine.keys() | theirs.keys() if mine.get(part) != theirs.get(part)}
