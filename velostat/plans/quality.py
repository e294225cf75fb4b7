"""Integrity checks and load diagnostics.

Parquet tables enforce neither keys nor NOT NULL, so each constraint of the
warehouse is a job that returns the offending rows; the daily load raises
when one returns anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat.functions.columns import load_day, station_key
from velostat.plans.feeds import NANTES, PARIS
from velostat.sources.tables import COMMUNE_ROWS, NANTES_ROWS, PARIS_ROWS

# (table, feed name, key column) of each raw poll table.
RAW_KEYS = ((COMMUNE_ROWS, "communes", "code"),
            (PARIS_ROWS, "paris", "stationcode"),
            (NANTES_ROWS, "nantes", "number"))


def null_violations(raws: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and poll, records whose key is NULL (an empty string is a key)."""
    out = None
    for table, _, key in RAW_KEYS:
        part = (raws[table].where(F.col(key).isNull())
                .groupBy("fetched_at").agg(F.count(F.lit(1)).alias("null_keys"))
                .select(F.lit(table).alias("table_name"), "fetched_at", "null_keys"))
        out = part if out is None else out.unionByName(part)
    return out


def quarantined_records(raws: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The raw records no history may take, per table (NULL key)."""
    return {table: raws[table].where(F.col(key).isNull()) for table, _, key in RAW_KEYS}


def quarantined_union(raws: dict[str, DataFrame]) -> DataFrame:
    """All NULL-key raw records of the three tables as one frame of JSON rows."""
    out = None
    for table, _, key in RAW_KEYS:
        df = raws[table]
        part = df.where(F.col(key).isNull()).select(
            F.lit(table).alias("table_name"), "fetched_at",
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("record"))
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_keys(raws: dict[str, DataFrame]) -> DataFrame:
    """Station keys repeated within one poll: copies and distinct records.

    Distinct records compare whole rows with NULL equal to NULL (a struct of
    all columns). The distinct count is planned as two aggregations, the first
    keyed by the whole row, so a heavily repeated key is spread over tasks.
    """
    out = None
    for feed in (PARIS, NANTES):
        df = raws[feed.table]
        whole = F.struct(*[F.col(c) for c in df.columns])
        part = (df.where(F.col(feed.code).isNotNull())
                .groupBy("fetched_at", F.col(feed.code).alias("station_code"))
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.count_distinct(whole).alias("distinct_records"))
                .where(F.col("copies") > 1)
                .select(F.lit(feed.table).alias("table_name"), "fetched_at", "station_code",
                        "copies", "distinct_records"))
        out = part if out is None else out.unionByName(part)
    return out


def orphan_facts(fact: DataFrame, dim_station: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Fact rows whose station or city has no dimension row."""
    stations = dim_station.select(F.col("id").alias("_sid"), F.lit(True).alias("_has_station"))
    cities = dim_city.select(F.col("id").alias("_cid"), F.lit(True).alias("_has_city"))
    j = fact.join(stations, fact["station_id"] == stations["_sid"], "left")
    j = j.join(cities, j["city_id"] == cities["_cid"], "left")
    no_station = F.col("_has_station").isNull()
    no_city = F.col("_has_city").isNull()
    missing = (F.when(no_station & no_city, F.lit("both"))
               .when(no_station, F.lit("station")).when(no_city, F.lit("city")))
    return j.where(no_station | no_city).select("station_id", "city_id", "created_date",
                                                missing.alias("missing"))


def run_validation(raws: dict[str, DataFrame]) -> DataFrame:
    """Per run (distinct poll time over the three tables) and feed: records, NULL keys, ok.

    Each run is paired with the three feed names by exploding a literal
    array, so a feed absent from a run still gets its row (0 records).
    """
    counts = None
    for table, feed, key in RAW_KEYS:
        part = (raws[table].groupBy(F.col("fetched_at").alias("run_at"))
                .agg(F.count(F.lit(1)).alias("records"),
                     F.count_if(F.col(key).isNull()).alias("null_keys"))
                .withColumn("feed", F.lit(feed)))
        counts = part if counts is None else counts.unionByName(part)
    runs = counts.select("run_at").distinct().select(
        "run_at", F.explode(F.array(*[F.lit(f) for _, f, _ in RAW_KEYS])).alias("feed"))
    out = runs.join(counts, ["run_at", "feed"], "left")
    records = F.coalesce("records", F.lit(0)).cast("bigint")
    return out.select("run_at", "feed", records.alias("records"),
                      F.coalesce("null_keys", F.lit(0)).cast("bigint").alias("null_keys"),
                      (records > 0).alias("ok"))


def poll_completeness(raws: dict[str, DataFrame]) -> DataFrame:
    """Per feed and poll: stations present, new since the previous poll, and dropped.

    Polls are numbered per feed (a small table, broadcast); each key's
    presence rows are then compared with its previous and next presence in a
    window per (feed, key), which holds at most one row per poll.
    """
    keys = None
    for feed in (PARIS, NANTES):
        part = (raws[feed.table].where(F.col(feed.code).isNotNull())
                .select(F.lit(feed.name).alias("feed"), "fetched_at",
                        F.col(feed.code).alias("key")).distinct())
        keys = part if keys is None else keys.unionByName(part)
    polls = keys.select("feed", "fetched_at").distinct()
    polls = polls.withColumn(
        "idx", F.row_number().over(Window.partitionBy("feed").orderBy("fetched_at")))
    k = keys.join(polls, ["feed", "fetched_at"], "inner")
    w = Window.partitionBy("feed", "key").orderBy("idx")
    k = k.select("feed", "idx", F.lag("idx").over(w).alias("prev_idx"),
                 F.lead("idx").over(w).alias("next_idx"))
    added = ((F.col("prev_idx").isNull()) | (F.col("prev_idx") != F.col("idx") - 1))
    present = (k.groupBy("feed", "idx")
               .agg(F.count(F.lit(1)).alias("stations"), F.count_if(added).alias("added")))
    gone = (F.col("next_idx").isNull()) | (F.col("next_idx") != F.col("idx") + 1)
    dropped = (k.where(gone)
               .groupBy("feed", (F.col("idx") + 1).alias("idx"))
               .agg(F.count(F.lit(1)).alias("dropped")))
    out = (polls.join(present, ["feed", "idx"], "left")
           .join(dropped, ["feed", "idx"], "left"))
    return out.select("feed", "fetched_at",
                      F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"),
                      F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
                      F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"))


def _rerun_effects(keys: DataFrame, history: str) -> DataFrame:
    """Replaced, inserted and kept keys of each poll after a day's first poll.

    ``keys`` holds distinct (key, day, run_at). A key is replaced when it was
    carried earlier that day, else inserted; keys carried earlier and not now
    are kept. Earlier carried keys are a running sum of each poll's inserts.
    """
    first = keys.groupBy("key", "day").agg(F.min("run_at").alias("_first"))
    k = keys.join(first, ["key", "day"], "inner")
    per_run = (k.groupBy("day", "run_at")
               .agg(F.count_if(F.col("_first") < F.col("run_at")).alias("replaced"),
                    F.count_if(F.col("_first") == F.col("run_at")).alias("inserted")))
    w = Window.partitionBy("day").orderBy("run_at")
    before = F.coalesce(F.sum("inserted").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    ranked = per_run.select("day", "run_at", "replaced", "inserted",
                            before.alias("_before"),
                            F.row_number().over(w).alias("_n"))
    return ranked.where(F.col("_n") > 1).select(
        F.lit(history).alias("history"), "run_at",
        F.col("replaced").cast("bigint").alias("replaced"),
        F.col("inserted").cast("bigint").alias("inserted"),
        (F.col("_before") - F.col("replaced")).cast("bigint").alias("kept"))


def history_upsert(raws: dict[str, DataFrame]) -> DataFrame:
    """What each same-day rerun changed in the city, station and statement histories."""
    cities = raws[COMMUNE_ROWS].select(
        F.col("code").alias("key"), load_day().alias("day"),
        F.col("fetched_at").alias("run_at")).distinct()
    stations = None
    for feed in (PARIS, NANTES):
        part = (raws[feed.table].where(F.col(feed.code).isNotNull())
                .select(station_key(feed.prefix, feed.code).alias("key"),
                        load_day().alias("day"), F.col("fetched_at").alias("run_at"))
                .distinct())
        stations = part if stations is None else stations.unionByName(part)
    station_effects = _rerun_effects(stations, "station")
    statement_effects = station_effects.withColumn("history", F.lit("statement"))
    return (_rerun_effects(cities, "city")
            .unionByName(station_effects)
            .unionByName(statement_effects))
