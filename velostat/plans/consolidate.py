"""Conform raw polls into the dated history tables.

A *poll* is one ``fetched_at``; its load day is that date. For every history
the row kept for (key, day) comes from the latest poll of that day carrying
the key, so a same-day rerun replaces what it carries and keeps the rest.
That rule is a per-key maximum, so the whole replay is one aggregation rather
than a loop over polls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat.functions.columns import (
    descending_nulls_last,
    load_day,
    reading_day,
    reading_instant,
    station_key,
)
from velostat.operators.latest import latest_per_key
from velostat.plans.feeds import STATION_FEEDS, StationFeed

CITY_HISTORY_COLUMNS = ("id", "name", "nb_inhabitants", "created_date")
STATION_HISTORY_COLUMNS = ("id", "code", "name", "city_name", "city_code", "address",
                           "longitude", "latitude", "status", "created_date", "capacitty")
STATEMENT_HISTORY_COLUMNS = ("station_id", "bicycle_docks_available", "bicycle_available",
                             "last_statement_date", "created_date")
DIM_CITY_COLUMNS = ("id", "name", "nb_inhabitants")
DIM_STATION_COLUMNS = ("id", "code", "name", "address", "longitude", "latitude",
                       "status", "capacitty")
STATION_BATCH_COLUMNS = STATION_HISTORY_COLUMNS + ("fetched_at",)
STATEMENT_BATCH_COLUMNS = STATEMENT_HISTORY_COLUMNS + ("fetched_at",)

# Columns of one chosen raw station record, enough for both histories and the fact.
RECORD_COLUMNS = ("id", "code", "name", "city_name", "city_code", "address", "longitude",
                  "latitude", "status", "capacitty", "bicycle_docks_available",
                  "bicycle_available", "last_statement_date", "created_date", "fetched_at")

# Polls are shuffled by load day, and the stations of a day in this many parts,
# so that a load of a single day keeps several tasks busy too.
PARTS_OF_DAY = 16


# --------------------------------------------------------------------------- cities

def city_history(commune_rows: DataFrame) -> DataFrame:
    """One row per (commune code, load day) from the latest poll listing it.

    Within one poll, repeats of a code keep the greatest population (NULL
    last), then the greatest name. Rows without a code are left out.
    """
    rows = commune_rows.where(F.col("code").isNotNull()).select(
        F.col("code").alias("id"),
        F.col("nom").alias("name"),
        F.col("population").try_cast("int").alias("nb_inhabitants"),
        load_day().alias("created_date"),
        F.col("fetched_at"),
        F.col("population").alias("_population"),
    )
    order = F.struct(F.col("fetched_at"),
                     descending_nulls_last(["_population", "name"]))
    picked = latest_per_key(rows.withColumn("_order", order), ["id", "created_date"],
                            F.col("_order"))
    return picked.select(*CITY_HISTORY_COLUMNS)


def name_lookup_intervals(city_hist: DataFrame) -> DataFrame:
    """The name-to-code lookup as validity intervals over load days.

    For a load day D the lookup of a lower-cased name is the code of its row
    at the newest ``created_date <= D``, the greatest code among homonyms.
    A code holds from its day until the day the name gets another one, so the
    lookup has about one row per name, however many days are loaded.
    """
    per_day = (city_hist.where(F.col("name").isNotNull())
               .groupBy(F.lower("name").alias("name_key"), "created_date")
               .agg(F.max("id").alias("city_code")))
    nxt = Window.partitionBy("name_key").orderBy("created_date")
    changed = (per_day.withColumn("_before", F.lag("city_code").over(nxt))
               .where(~F.col("_before").eqNullSafe(F.col("city_code"))))
    return changed.select(
        "name_key", "city_code",
        F.col("created_date").alias("valid_from"),
        F.lead("created_date").over(nxt).alias("valid_to"),
    )


def city_code_lookup(city_hist: DataFrame, as_of: str | None = None) -> DataFrame:
    """One code per lower-cased commune name, from history rows up to ``as_of``."""
    hist = city_hist if as_of is None else city_hist.where(
        F.col("created_date") <= F.lit(as_of).cast("date"))
    named = hist.where(F.col("name").isNotNull()).select(
        F.lower("name").alias("name_key"), "id", "created_date")
    return (named.groupBy("name_key")
            .agg(F.max_by("id", F.struct("created_date", "id")).alias("city_code")))


def resolve_city_codes(records: DataFrame, city_hist: DataFrame) -> DataFrame:
    """Fill ``city_code`` of name-keyed records from the lookup as of their load day.

    A left join on the lower-cased name inside the interval holding the
    record's day: every record keeps exactly one row, NULL on a miss. The
    lookup has about one row per commune of the register, so it travels to the
    records, and they stay where they are.
    """
    lookup = F.broadcast(name_lookup_intervals(city_hist).withColumnRenamed("city_code", "_code"))
    cond = ((F.lower(records["city_name"]) == lookup["name_key"])
            & (records["created_date"] >= lookup["valid_from"])
            & (lookup["valid_to"].isNull() | (records["created_date"] < lookup["valid_to"])))
    joined = records.join(lookup, cond, "left")
    return joined.withColumn("city_code", F.col("_code")).drop(
        "_code", "name_key", "valid_from", "valid_to")


# --------------------------------------------------------------------------- stations

def record_order(feed: StationFeed) -> Column:
    """Ranks repeats of one station within a poll.

    The latest reading instant comes first (NULL last), then the greatest raw
    columns in table order.
    """
    pos = F.col(feed.position)
    order_cols: list[Column | str] = [reading_instant(feed.reading)]
    for c in feed.table_order:
        if c == feed.position:
            order_cols += [pos.isNotNull(), pos["lon"], pos["lat"]]
        else:
            order_cols.append(c)
    return descending_nulls_last(order_cols)


def ranked_records(raw: DataFrame, feed: StationFeed, keys: Sequence[str]) -> DataFrame:
    """The raw record that counts per ``keys``: that of the latest poll, repeats resolved as by ``record_order``.

    The ranking is made of the record's own columns, and the record is read
    back from it. So every value is sorted and shuffled once, not twice. NULL
    is less than any value.
    """
    pos = F.col(feed.position)
    place = F.when(pos.isNotNull(), F.struct(pos["lon"].alias("lon"), pos["lat"].alias("lat"))).alias(feed.position)
    times = [] if "fetched_at" in keys else ["fetched_at"]
    rank = F.struct(*times, reading_instant(feed.reading).alias("_instant"),
                    *[place if c == feed.position else c for c in feed.table_order])
    picked = raw.groupBy(*keys).agg(F.max(rank).alias("_record"))
    return picked.select(*keys, *[F.col("_record")[c].alias(c) for c in (*times, *feed.table_order)])


def conformed(rows: DataFrame, feed: StationFeed, *others: str) -> DataFrame:
    """Raw records of a station feed, dated with ``created_date``, in the columns that all feeds share, and ``others``."""
    pos = F.col(feed.position)
    return rows.select(
        station_key(feed.prefix, feed.code).alias("id"),
        F.col(feed.code).alias("code"),
        F.col(feed.station_name).alias("name"),
        F.col(feed.city_name).alias("city_name"),
        (F.col(feed.city_code) if feed.city_code else F.lit(None)).cast("string").alias("city_code"),
        (F.col(feed.address) if feed.address else F.lit(None)).cast("string").alias("address"),
        pos["lon"].cast("float").alias("longitude"),
        pos["lat"].cast("float").alias("latitude"),
        F.col(feed.status).alias("status"),
        F.col(feed.capacity).try_cast("int").alias("capacitty"),
        F.col(feed.docks).try_cast("int").alias("bicycle_docks_available"),
        F.col(feed.bikes).try_cast("int").alias("bicycle_available"),
        reading_day(feed.reading).alias("last_statement_date"),
        F.col("created_date"),
        F.col("fetched_at"),
        *others,
    )


def with_polls_after(records: DataFrame, *station: str) -> DataFrame:
    """``records`` with what the polls after each say about the same ``station`` (its key columns) on that day.

    ``next_poll`` is the time of its next poll, NULL for the last one.
    ``last_in_city`` tells whether no later poll has it in the same city.
    """
    day = [*station, "created_date"]
    return records.withColumns({
        "next_poll": F.lead("fetched_at").over(Window.partitionBy(*day).orderBy("fetched_at")),
        "last_in_city": F.lead("fetched_at").over(Window.partitionBy(*day, "city_code").orderBy("fetched_at")).isNull()})


def by_day(rows: DataFrame, feed: StationFeed) -> DataFrame:
    """Raw station rows with their ``created_date``, the rows of a load day brought together in ``PARTS_OF_DAY`` parts.

    ``day_part`` tells the part, and a station is in one part of a day. This
    one shuffle serves to resolve repeats, to compare a station's polls of a
    day, and to write tables that are stored by day. Plans that read the same
    rows in several ways share it. No task sorts rows before it, so the memory
    of a task does not depend on how large the input files are.
    """
    part = F.pmod(F.hash(feed.code), F.lit(PARTS_OF_DAY))
    return rows.withColumns({"created_date": load_day(), "day_part": part}).repartition("created_date", "day_part")


def has_station(feed: StationFeed) -> Column:
    """True for records with a station code.

    It also says so of the station's id, as joins on the id do. So plans with
    and without such a join read alike rows, and share their shuffle.
    """
    return F.col(feed.code).isNotNull() & station_key(feed.prefix, feed.code).isNotNull()


def poll_records(raw: DataFrame, feed: StationFeed) -> DataFrame:
    """One record per (poll, station) of one feed, repeats resolved, no city lookup; NULL station codes left out.

    The records lie as ``by_day`` puts them, and have their ``day_part``.
    """
    rows = by_day(raw.where(has_station(feed)), feed)
    return conformed(ranked_records(rows, feed, ["created_date", "day_part", feed.code, "fetched_at"]), feed, "day_part")


def feed_batches(raw: DataFrame, feed: StationFeed, city_hist: DataFrame | None) -> DataFrame:
    """Per-poll records of one feed ``with_polls_after``, with the city code filled (looked up if needed)."""
    recs = poll_records(raw, feed)
    if feed.city_by_name:
        recs = resolve_city_codes(recs, city_hist)
    return with_polls_after(recs, "day_part", "code").select(*RECORD_COLUMNS, "next_poll", "last_in_city")


def day_records(raws: dict[str, DataFrame], city_hist: DataFrame | None) -> DataFrame:
    """The record each station keeps per load day: its latest poll that day.

    One aggregation per feed over (station, day) ranks polls by time and then
    repeats within the poll, so both histories come from the same raw record.
    The name lookup runs after the reduction, on one row per station and day;
    without ``city_hist``, feeds that only name their city get no city code.
    """
    parts = []
    for feed in STATION_FEEDS:
        # The facts are cut to rows with a day as well; alike rows are shuffled once for both.
        rows = by_day(raws[feed.table].where(has_station(feed) & load_day().isNotNull()), feed)
        chosen = conformed(ranked_records(rows, feed, ["created_date", "day_part", feed.code]), feed)
        if feed.city_by_name and city_hist is not None:
            chosen = resolve_city_codes(chosen, city_hist)
        parts.append(chosen.select(*RECORD_COLUMNS))
    return parts[0].unionByName(parts[1])


def latest_records(raws: dict[str, DataFrame]) -> DataFrame:
    """The newest record of each station (both feeds), straight from the raw polls; its day is ``set_on``.

    That is its row of the latest day in the history, without deriving the other days.
    """
    parts = []
    for feed in STATION_FEEDS:
        chosen = ranked_records(raws[feed.table].where(F.col(feed.code).isNotNull()), feed, [feed.code])
        parts.append(conformed(chosen.withColumn("created_date", load_day()), feed)
                     .select(*DIM_STATION_COLUMNS, F.col("created_date").alias("set_on")))
    return parts[0].unionByName(parts[1])


def station_history_from(records: DataFrame) -> DataFrame:
    return records.select(*STATION_HISTORY_COLUMNS)


def statement_history_from(records: DataFrame) -> DataFrame:
    return records.select(F.col("id").alias("station_id"), "bicycle_docks_available",
                          "bicycle_available", "last_statement_date", "created_date")


def station_batch(records: DataFrame) -> DataFrame:
    """Per-poll records in the station history's columns plus ``fetched_at``."""
    return records.select(*STATION_BATCH_COLUMNS)


def statement_batch(records: DataFrame) -> DataFrame:
    """Per-poll records in the statement history's columns plus ``fetched_at``."""
    return records.select(
        F.col("id").alias("station_id"), "bicycle_docks_available", "bicycle_available",
        "last_statement_date", "created_date", "fetched_at")


def latest_day(df: DataFrame, column: str = "created_date") -> DataFrame:
    """Rows at the table-wide greatest ``column``; nothing from an empty table.

    Written as a scalar subquery so that, on a table partitioned by the
    column, the maximum becomes a partition filter of the scan.
    """
    return df.where(F.col(column) == df.select(F.max(column)).scalar())


def day_records_from_polls(polls: DataFrame) -> DataFrame:
    """Per (station, load day), the record of the day's latest poll carrying it: the one without a ``next_poll``."""
    return polls.where(F.col("next_poll").isNull()).select(*RECORD_COLUMNS)
