"""Single rules on small invented rows with their expected results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from velostat.functions.columns import strict_bigint
from velostat.plans import reports, star

DAY = dt.date(2024, 10, 1)


def at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 10, 1, hour)


def test_a_count_may_not_end_in_a_line_break(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("-3",), ("1a",)], "t string").select(strict_bigint("t").alias("n"))
    assert [r["n"] for r in rows.collect()] == [12, None, -3, None]


def test_a_city_listed_after_its_station_moved_gives_no_fact(spark):
    polls = spark.createDataFrame(
        [("s1", "00007", 5, 1, DAY, DAY, at(6)), ("s1", None, 6, 2, DAY, DAY, at(18)),
         ("s2", "00007", 7, 3, DAY, DAY, at(6))],
        "id string, city_code string, bicycle_docks_available int, bicycle_available int, "
        "last_statement_date date, created_date date, fetched_at timestamp_ntz")
    register = spark.createDataFrame([("00007", at(18))], "code string, fetched_at timestamp_ntz")
    assert [r["station_id"] for r in star.fact_over_runs(polls, register).collect()] == ["s2"]


def test_mean_bikes_by_station(spark):
    fact = spark.createDataFrame([("a", 2), ("a", 5), ("b", None)], "station_id string, bicycle_available int")
    stations = spark.createDataFrame([("a", "A", "x", "x"), ("b", "B", "x", "x")], "id string, name string, code string, address string")
    means = [v for r in reports.bikes_by_station(fact, stations).collect() for v in r if isinstance(v, float)]
    assert means == [3.5]


def test_facts_of_the_last_day_need_a_listed_city_and_a_station_that_day(spark):
    records = spark.createDataFrame(
        [("s1", "00007", DAY), ("s1", "00008", DAY + dt.timedelta(1)), ("s2", "00007", DAY),
         ("s3", "00000", DAY + dt.timedelta(1)), ("s4", None, DAY + dt.timedelta(1)), ("s5", "2A004", DAY + dt.timedelta(1))],
        "id string, city_code string, created_date date")
    records = records.select("*", F.lit(4).alias("bicycle_docks_available"), F.lit(3).alias("bicycle_available"),
                             F.col("created_date").alias("last_statement_date"))
    cities = spark.createDataFrame([("00007", DAY), ("00008", DAY + dt.timedelta(1)), ("00000", DAY + dt.timedelta(1)),
                                    ("2A004", DAY + dt.timedelta(1))], "id string, created_date date")
    facts = star.fact_statement(records, cities, F.lit("2024-10-02").cast("date")).collect()
    assert {(r["station_id"], r["city_id"]) for r in facts} == {("s1", "00008"), ("s5", "2A004")}
