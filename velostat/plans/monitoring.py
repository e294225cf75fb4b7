"""Signs that a feed or a station has changed or stands still."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat.functions import payload as J
from velostat.functions.columns import load_day, reading_instant
from velostat.plans.feeds import STATION_FEEDS

LOCAL_ZONE = "Europe/Paris"
DAY_SECONDS = 86_400
PERCENTILES = (50, 90, 99)


def idle_spans(statements: DataFrame) -> DataFrame:
    """Longest runs of two or more load days on which a station's bike count stayed the same.

    Load days are numbered through, so calendar days without a load do not
    matter. Within one station and count, the day's number less the row's
    number is the same exactly for days in a row.
    """
    days = statements.select("created_date").distinct()
    # One row per load day.
    days = F.broadcast(days.withColumn("_day", F.row_number().over(Window.orderBy("created_date"))))
    same = Window.partitionBy("station_id", "bicycle_available").orderBy("_day")
    rows = statements.where(F.col("bicycle_available").isNotNull()).join(days, "created_date")
    return (rows.withColumn("_run", F.col("_day") - F.row_number().over(same))
            .groupBy("station_id", "bicycle_available", "_run")
            .agg(F.min("created_date").alias("first_day"), F.max("created_date").alias("last_day"),
                 F.count(F.lit(1)).alias("load_days"), F.count_distinct("last_statement_date").alias("reading_dates"))
            .where("load_days >= 2")
            .select("station_id", "first_day", "last_day", "load_days", "bicycle_available", "reading_dates"))


def reading_lags(raws: dict[str, DataFrame], zone: str = LOCAL_ZONE) -> DataFrame:
    """Per feed and day, how long before its poll each reading was taken, in whole seconds.

    Polls carry local time in ``zone``, readings their own offset. Readings
    are first counted by lag, so exact percentiles need one row per lag.
    """
    polled = F.concat(F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col("fetched_at")).cast("string"), F.lit("Z"))
    counts = None
    for feed in STATION_FEEDS:
        text = F.trim(feed.reading)
        has_offset = text.rlike(r"[0-9]:[0-9]{2}.*([Zz]|[+-][0-9]{2}:?[0-9]{2})$")
        read = F.when(has_offset, reading_instant(F.regexp_replace(text, "([+-][0-9]{2})([0-9]{2})$", "$1:$2")))
        micros = F.unix_micros(polled.cast("timestamp")) - F.unix_micros(read)
        part = (raws[feed.table].select(F.lit(feed.name).alias("feed"), load_day().alias("day"),
                                        F.floor(micros / 1_000_000).alias("lag"))
                .groupBy("feed", "day", "lag").agg(F.count(F.lit(1)).alias("rows")))
        counts = part if counts is None else counts.unionByName(part)
    known = F.when(F.col("lag").isNotNull(), F.col("rows"))
    day = Window.partitionBy("feed", "day")
    counts = counts.withColumns({"upto": F.sum(known).over(day.orderBy("lag")), "all": F.sum(known).over(day)})
    percentiles = [F.min(F.when(F.col("upto") * 100 >= F.col("all") * p, F.col("lag"))).alias(f"p{p}_lag")
                   for p in PERCENTILES]
    return counts.groupBy("feed", "day").agg(
        F.coalesce(F.sum(known), F.lit(0)).alias("readings"),
        F.coalesce(F.sum(F.when(F.col("lag").isNull(), F.col("rows"))), F.lit(0)).alias("unknown"),
        F.min("lag").alias("min_lag"), *percentiles, F.max("lag").alias("max_lag"),
        F.coalesce(F.sum(F.when(F.col("lag") >= DAY_SECONDS, F.col("rows"))), F.lit(0)).alias("day_old"))


def field_profile(cells: DataFrame) -> DataFrame:
    """Every field of the landed records, per feed and day: how often it came, how often NULL, of which types.

    Objects count through their fields, named by dotted paths. One pass over
    the records takes one level of them; the passes end with the deepest level.
    """
    place = ["feed", "landing_day"]
    records = (cells.where(J.verdict(F.col("body")) == J.RECORDS)
               .select(*place, F.explode(F.from_json("body", "array<map<string,variant>>", J.STRICT_JSON)).alias("fields")))
    totals = records.groupBy(*place).agg(F.count(F.lit(1)).alias("records"))
    level = records.select(*place, F.lit("").alias("prefix"), "fields")
    counts = None
    while True:
        values = level.select(*place, "prefix", F.explode("fields").alias("name", "value")).select(
            *place, F.concat("prefix", "name").alias("field"), "value", F.schema_of_variant("value").alias("type"))
        is_object = F.col("type").startswith("OBJECT")
        part = (values.where(~is_object)
                .groupBy(*place, "field", F.regexp_extract("type", "^[A-Z]+", 0).alias("type")).agg(F.count(F.lit(1)).alias("rows")))
        counts = part if counts is None else counts.unionByName(part)
        level = values.where(is_object).select(
            *place, F.concat("field", F.lit(".")).alias("prefix"),
            F.try_variant_get("value", "$", "map<string,variant>").alias("fields"))
        if level.isEmpty():
            break
    names = {"ARRAY": "array", "BOOLEAN": "boolean", "STRING": "string", "VOID": None}
    kind = F.lit("number")
    for name, shown in names.items():
        kind = F.when(F.col("type") == name, F.lit(shown)).otherwise(kind)
    seen = counts.groupBy(*place, "field").agg(
        F.sum("rows").alias("present"), F.sum(F.when(F.col("type") == "VOID", F.col("rows"))).alias("nulls"),
        F.array_sort(F.collect_set(kind)).alias("types"))
    every = totals.join(counts.select("feed", "field").distinct(), "feed")
    return every.join(seen, [*place, "field"], "left").select(
        *place, "field", "records", F.coalesce("present", F.lit(0)).alias("present"),
        F.coalesce("nulls", F.lit(0)).alias("nulls"),
        F.coalesce("types", F.array().cast("array<string>")).alias("types"))
