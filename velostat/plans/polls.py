"""Polls kept in the warehouse, for loads whose raw rows arrive piece by piece.

Of the repeats of one station (or commune) within a poll, only the record that
counts is kept, so the same rows stay whatever the order of arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.functions.columns import descending_nulls_last, load_day
from velostat.operators.latest import latest_per_key
from velostat.plans.consolidate import by_day, ranked_records
from velostat.plans.feeds import STATION_FEEDS
from velostat.sources.tables import COMMUNE_ROWS, POLL_COLUMNS, POLL_TABLES
from velostat.sources.warehouse import Warehouse


def _one_per_poll(table: str, rows: DataFrame) -> DataFrame:
    """The record of each key that counts in each poll; one record without a key stays too."""
    if table == COMMUNE_ROWS:
        return latest_per_key(rows, ["fetched_at", "code"], descending_nulls_last(["population", "nom"]))
    feed = next(feed for feed in STATION_FEEDS if feed.table == table)
    return ranked_records(by_day(rows, feed), feed, ["created_date", "day_part", feed.code, "fetched_at"]).select(*rows.columns)


def store_polls(wh: Warehouse, table: str, rows: DataFrame) -> list[dt.date]:
    """Add raw ``rows`` to the polls kept in ``wh``; returns the load days they touch, oldest first.

    Adding the same rows again changes nothing.
    """
    columns = T.StructType.fromDDL(POLL_COLUMNS[table]).fieldNames()
    dated = _one_per_poll(table, rows.select(*columns).withColumn("created_date", load_day()))
    wh.merge(table, dated, ["created_date"], lambda old, new: _one_per_poll(table, old.unionByName(new)))
    # One row per load day reaches the driver.
    return sorted(row["day"] for row in rows.select(F.to_date("fetched_at").alias("day")).distinct().collect())


def stored_polls(wh: Warehouse) -> dict[str, DataFrame]:
    """All polls kept in ``wh``, as raw tables."""
    return {name: wh.read_parts(name, T.StructType.fromDDL(f"{POLL_COLUMNS[name]}, created_date date"))
            for name in POLL_TABLES}
