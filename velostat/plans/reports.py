"""Reports over the star schema and the histories.

Every report aggregates the large side first (partial aggregation before the
shuffle) and only then joins the small dimension it needs for names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat.functions.columns import is_zero_code
from velostat.plans.consolidate import latest_day

DEFAULT_CITIES = ("bellerive", "ardenne-sur-mer", "montval")


def docks_by_city(fact: DataFrame, latest_station_day, dim_city: DataFrame,
                  cities: Sequence[str] = DEFAULT_CITIES) -> DataFrame:
    """Free docks per city on the station history's latest load day.

    ``latest_station_day`` is that day as a column (a scalar subquery).
    Cities are matched on their lower-cased name (white space counts); two
    cities sharing a name give two rows.
    """
    day = latest_station_day
    totals = (fact.where(F.col("created_date") == day)
              .groupBy("city_id")
              .agg(F.sum("bicycle_docks_available").cast("bigint")
                   .alias("sum_bicycle_docks_available")))
    wanted = dim_city.where(F.lower("name").isin(list(cities))).select("id", "name")
    joined = totals.join(wanted, totals["city_id"] == wanted["id"], "inner")
    return joined.select("name", "sum_bicycle_docks_available")


def bikes_by_station(fact: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Mean available bikes per station over every fact row, with its descriptions.

    The column keeps its historical name ``avg_dock_available`` although it
    averages bikes.
    """
    means = fact.groupBy("station_id").agg(F.avg("bicycle_available").alias("avg_dock_available"))
    joined = means.join(dim_station, means["station_id"] == dim_station["id"], "inner")
    return joined.select("name", "code", "address", "avg_dock_available")


def station_preview(latest_stations: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` station rows of the latest load day by id (a top-k)."""
    return latest_stations.orderBy("id").limit(n)


def with_city_names(rows: DataFrame, dim_city: DataFrame) -> DataFrame:
    """``rows`` with the ``name`` of their ``city_id``, NULL where the dimension lacks it."""
    names = dim_city.select(F.col("id").alias("city_id"), "name")
    return rows.join(names, "city_id", "left")


def daily_city_figures(fact: DataFrame) -> DataFrame:
    """Per load day and city: free docks, bikes and reporting stations."""
    return (fact.groupBy("created_date", "city_id")
            .agg(F.sum("bicycle_docks_available").cast("bigint").alias("free_docks"),
                 F.sum("bicycle_available").cast("bigint").alias("bikes"),
                 F.count_distinct("station_id").alias("stations")))


def docks_by_city_daily(fact: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Per load day and city: its name, free docks, bikes and reporting stations."""
    return with_city_names(daily_city_figures(fact), dim_city).select("created_date", "city_id", "name", "free_docks", "bikes", "stations")


def bikes_by_city_mean(fact: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Per city, mean bikes and free docks over all its fact rows."""
    means = (fact.groupBy("city_id")
             .agg(F.avg("bicycle_available").alias("avg_bikes"),
                  F.avg("bicycle_docks_available").alias("avg_free_docks"),
                  F.count(F.lit(1)).alias("readings")))
    names = dim_city.select(F.col("id").alias("_id"), "name")
    joined = means.join(names, means["city_id"] == names["_id"], "left")
    return joined.select("city_id", "name", "avg_bikes", "avg_free_docks", "readings")


def city_capacity_totals(latest_fact: DataFrame, latest_stations: DataFrame,
                         dim_city: DataFrame) -> DataFrame:
    """Per city of the latest facts: reporting stations and their installed docks."""
    caps = latest_stations.select(F.col("id").alias("_sid"), "capacitty")
    per_station = (latest_fact.select("city_id", "station_id").distinct()
                   .join(caps, F.col("station_id") == F.col("_sid"), "left"))
    totals = (per_station.groupBy("city_id")
              .agg(F.count_distinct("station_id").alias("stations"),
                   F.sum("capacitty").cast("bigint").alias("total_capacity")))
    names = dim_city.select(F.col("id").alias("_id"), "name")
    joined = totals.join(names, totals["city_id"] == names["_id"], "left")
    return joined.select("city_id", "name", "stations", "total_capacity")


def unresolved_station_cities(latest_stations: DataFrame, city_hist: DataFrame) -> DataFrame:
    """Latest-day stations whose city code is NULL, zero or not in the register."""
    known = latest_day(city_hist).select(F.col("id").alias("_known"))
    joined = latest_stations.join(known, latest_stations["city_code"] == known["_known"], "left")
    reason = (F.when(F.col("city_code").isNull(), "null_code")
              .when(is_zero_code("city_code"), "zero_code")
              .when(F.col("_known").isNull(), "unknown_code"))
    return (joined.select("id", "city_name", "city_code", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def city_name_conflicts(city_hist: DataFrame, lookup: DataFrame) -> DataFrame:
    """Lower-cased commune names carried by several codes, with the code chosen."""
    shared = (city_hist.where(F.col("name").isNotNull())
              .groupBy(F.lower("name").alias("name_key"))
              .agg(F.count_distinct("id").alias("codes"))
              .where(F.col("codes") > 1))
    return shared.join(lookup, "name_key", "left").select(
        "name_key", "codes", F.col("city_code").alias("chosen_code"))


def stale_readings(statement_hist: DataFrame) -> DataFrame:
    """Readings dated before the day they were loaded, with the lag in days."""
    return (statement_hist.where(F.col("last_statement_date") < F.col("created_date"))
            .select("station_id", "created_date", "last_statement_date",
                    F.datediff("created_date", "last_statement_date").alias("lag_days")))


CHANGE_COLUMNS = ("name", "city_name", "city_code", "address", "longitude", "latitude",
                  "status", "capacitty")


def station_changes(station_hist: DataFrame) -> DataFrame:
    """Each change of a station's descriptive values between consecutive load days.

    The window holds one station's days, a bounded count per key.
    """
    w = Window.partitionBy("id").orderBy("created_date")
    prev = station_hist.select(
        "id", "created_date",
        F.lag("created_date").over(w).alias("previous_date"),
        *[F.col(c) for c in CHANGE_COLUMNS],
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in CHANGE_COLUMNS],
    ).where(F.col("previous_date").isNotNull())
    flags = [F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in CHANGE_COLUMNS]
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (prev.select("id", "created_date", "previous_date", changed.alias("changed"))
            .where(F.size("changed") > 0))


def station_churn(station_hist: DataFrame) -> DataFrame:
    """Per station: first and last load day, days present and presence on the last day."""
    last = station_hist.select(F.max("created_date")).scalar()
    return (station_hist.groupBy("id")
            .agg(F.min("created_date").alias("first_seen"),
                 F.max("created_date").alias("last_seen"),
                 F.count(F.lit(1)).alias("days_present"))
            .withColumn("active_last_day", F.coalesce(F.col("last_seen") == last, F.lit(False))))


def empty_full_stations(fact: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Per day and city: readings with no bike, with no free dock, and all readings."""
    counts = (fact.groupBy("created_date", "city_id")
              .agg(F.count_if(F.col("bicycle_available") == 0).alias("empty"),
                   F.count_if(F.col("bicycle_docks_available") == 0).alias("full"),
                   F.count(F.lit(1)).alias("readings")))
    names = dim_city.select(F.col("id").alias("_id"), "name")
    joined = counts.join(names, counts["city_id"] == names["_id"], "left")
    return joined.select("created_date", "city_id", "name", "empty", "full", "readings")


def occupancy_by_city_day(fact: DataFrame, station_hist: DataFrame) -> DataFrame:
    """Share of installed docks holding a bike, per day and city.

    The fact joins the station history on (station, day), both sides keyed by
    station and day, so the shuffle join is co-partitioned on those keys.
    """
    caps = station_hist.select(F.col("id").alias("station_id"), "created_date", "capacitty")
    joined = fact.join(caps, ["station_id", "created_date"], "left")
    both = F.col("bicycle_available").isNotNull() & F.col("capacitty").isNotNull()
    sums = (joined.groupBy("created_date", "city_id")
            .agg(F.sum(F.when(both, F.col("bicycle_available"))).cast("bigint").alias("bikes"),
                 F.sum(F.when(both, F.col("capacitty"))).cast("bigint").alias("capacity")))
    occ = F.when(F.col("capacity") != 0, F.col("bikes") / F.col("capacity"))
    return sums.select("created_date", "city_id", "bikes", "capacity", occ.alias("occupancy"))


def fact_reconciliation(statement_hist: DataFrame, fact: DataFrame) -> DataFrame:
    """Per load day: readings, fact rows, fact stations and readings left out."""
    readings = statement_hist.groupBy("created_date").agg(F.count(F.lit(1)).alias("readings"))
    facts = (fact.groupBy("created_date")
             .agg(F.count(F.lit(1)).alias("fact_rows"),
                  F.count_distinct("station_id").alias("fact_stations")))
    fact_keys = fact.select("station_id", "created_date").distinct()
    unmatched = (statement_hist.join(fact_keys, ["station_id", "created_date"], "left_anti")
                 .groupBy("created_date").agg(F.count(F.lit(1)).alias("unmatched")))
    out = (readings.join(facts, "created_date", "left")
           .join(unmatched, "created_date", "left"))
    return out.select("created_date", "readings",
                      F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
                      F.coalesce("fact_stations", F.lit(0)).alias("fact_stations"),
                      F.coalesce("unmatched", F.lit(0)).alias("unmatched"))


def commune_register_delta(city_hist: DataFrame) -> DataFrame:
    """Communes added, removed and revised between consecutive load days.

    Each load day is compared with the previous load day of the register. The
    day pairs are one row per load day, so they are broadcast; the register
    rows of the two days meet in one join on (id, day pair).
    """
    days = city_hist.select("created_date").distinct()
    pairs = (days.select("created_date",
                         F.lag("created_date").over(Window.orderBy("created_date"))
                         .alias("prev_day"))
             .where(F.col("prev_day").isNotNull()))
    now = city_hist.select("id", "name", "nb_inhabitants", "created_date",
                           F.lit(True).alias("_in_now"))
    before = city_hist.select("id", F.col("name").alias("_pname"),
                              F.col("nb_inhabitants").alias("_ppop"),
                              F.col("created_date").alias("prev_day"),
                              F.lit(True).alias("_in_then"))
    cur = now.join(pairs, "created_date", "inner")
    prv = before.join(pairs, "prev_day", "inner")
    both = cur.join(prv, ["id", "created_date", "prev_day"], "full_outer")
    now_flag = F.coalesce(F.col("_in_now"), F.lit(False))
    then_flag = F.coalesce(F.col("_in_then"), F.lit(False))
    differs = (~F.col("name").eqNullSafe(F.col("_pname"))
               | ~F.col("nb_inhabitants").eqNullSafe(F.col("_ppop")))
    return (both.groupBy("created_date")
            .agg(F.count_if(now_flag & ~then_flag).alias("added"),
                 F.count_if(then_flag & ~now_flag).alias("removed"),
                 F.count_if(now_flag & then_flag & differs).alias("revised")))


def status_mix_by_city(station_hist: DataFrame) -> DataFrame:
    """Stations per day, city code and the feed's own status word (NULLs grouped)."""
    return (station_hist.groupBy("created_date", "city_code", "status")
            .agg(F.count(F.lit(1)).alias("stations")))


def approx_distinct_stations(paris_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct stations per day and commune code of the code-keyed feed.

    HyperLogLog++ with relative standard deviation ``rsd``: mergeable partial
    sketches, so the shuffle carries one sketch per group and map task.
    """
    return (paris_rows.where(F.col("stationcode").isNotNull())
            .groupBy(F.to_date("fetched_at").alias("day"), "code_insee_commune")
            .agg(F.approx_count_distinct("stationcode", rsd).alias("stations")))


def approx_bikes_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of available bikes per city, from mergeable sketches."""
    return (fact.where(F.col("bicycle_available").isNotNull())
            .groupBy("city_id")
            .agg(F.percentile_approx("bicycle_available", [0.5, 0.9], accuracy).alias("_q"),
                 F.count(F.lit(1)).alias("n"))
            .select("city_id", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), "n"))
