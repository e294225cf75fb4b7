"""Operators and column rules on small rows built here, odd cases included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from velostat import queries as q
from velostat.functions.columns import is_zero_code, reading_day, strict_bigint
from velostat.operators.merge import key_violations, upsert
from velostat.plans import consolidate as C
from velostat.plans import star as S
from velostat.plans.feeds import PARIS
from velostat.plans.model import WarehouseModel
from velostat.session import stored

T0 = dt.datetime(2024, 12, 2, 6, 0)
T1 = dt.datetime(2024, 12, 2, 18, 0)

PARIS_SCHEMA = ("stationcode string, name string, nom_arrondissement_communes string, "
                "code_insee_commune string, coordonnees_geo struct<lon:double,lat:double>, "
                "is_installed string, capacity bigint, numdocksavailable bigint, "
                "numbikesavailable bigint, duedate string, fetched_at timestamp_ntz")

NANTES_SCHEMA = ("number string, name string, contract_name string, address string, "
                 "position struct<lon:double,lat:double>, status string, bike_stands bigint, "
                 "available_bike_stands bigint, available_bikes bigint, last_update string, "
                 "fetched_at timestamp_ntz")


def paris(spark, rows):
    # Station rows made up for the test.
    return spark.createDataFrame(rows, PARIS_SCHEMA)


def test_zero_codes_and_letters(spark):
    df = spark.createDataFrame([("0",), ("00000",), ("2A004",), ("75056",), (None,)], "c string")
    got = dict(df.select("c", is_zero_code("c").alias("z")).collect())
    assert got == {"0": True, "00000": True, "2A004": False, "75056": False, None: False}


def test_reading_day_ignores_offset(spark):
    df = spark.createDataFrame([("2024-12-03T23:30:00-02:00",), ("garbage",), (None,)], "t string")
    got = [r[0] for r in df.select(reading_day("t")).collect()]
    assert got == [dt.date(2024, 12, 3), None, None]


def test_strict_bigint(spark):
    df = spark.createDataFrame([("12",), ("-3",), (" 12",), ("abc",), ("1.5",), (None,)], "t string")
    assert [r[0] for r in df.select(strict_bigint("t")).collect()] == [12, -3, None, None, None, None]


def test_repeats_keep_latest_reading_then_greatest_columns(spark):
    rows = [
        ("100", "A", "Paris", "75056", (2.25, 48.75), "OUI", 20, 15, 5, "2024-12-02T05:00:00+00:00", T0),
        ("100", "B", "Paris", "75056", (2.25, 48.75), "OUI", 20, 14, 6, "2024-12-02T07:30:00+02:00", T0),
        ("100", "C", "Paris", "75056", (2.25, 48.75), "OUI", 20, 13, 7, None, T0),
        ("100", "A", "Paris", "75056", None, "OUI", 20, 12, 8, "2024-12-02T05:00:00+00:00", T0),
        (None, "Z", "Paris", "75056", None, "OUI", 20, 1, 1, "2024-12-02T09:00:00+00:00", T0),
    ]
    got = C.poll_records(paris(spark, rows), PARIS).collect()
    assert len(got) == 1
    # 07:30+02:00 is 05:30 UTC, the latest reading, so B wins; a NULL reading ranks last.
    assert got[0]["name"] == "B" and got[0]["bicycle_available"] == 6


def test_last_records_of_a_day_come_with_the_polls(spark, capsys):
    rows = [("100", name, "Paris", "75056", None, "OUI", 20, 15, 5, None, at)
            for name, at in (("first", T0), ("last", T1), ("next day", T1 + dt.timedelta(days=1)))]
    last = C.day_records_from_polls(C.feed_batches(paris(spark, rows), PARIS, None))
    last.explain()
    # A station's records of a day are shuffled once, for the polls and for the day alike.
    assert capsys.readouterr().out.count("Exchange ") == 1
    assert sorted(r["name"] for r in last.collect()) == ["last", "next day"]


def test_same_day_rerun_replaces_carried_and_keeps_others(spark):
    rows = [
        ("100", "A", "Paris", "75056", (2.25, 48.75), "OUI", 20, 15, 5, "2024-12-02T05:00:00+00:00", T0),
        ("101", "B", "Paris", "75056", (2.25, 48.75), "OUI", 20, 10, 10, "2024-12-02T05:00:00+00:00", T0),
        ("100", "A", "Paris", "75056", (2.25, 48.75), "OUI", 20, None, None, "2024-12-02T17:00:00+00:00", T1),
    ]
    raws = {"paris_station_rows": paris(spark, rows),
            "nantes_station_rows": spark.createDataFrame([], NANTES_SCHEMA)}
    cities = spark.createDataFrame([], "id string, name string, nb_inhabitants int, created_date date")
    hist = {r["station_id"]: r for r in
            C.statement_history_from(C.day_records(raws, cities)).collect()}
    assert set(hist) == {"PARIS-100", "PARIS-101"}
    assert hist["PARIS-100"]["bicycle_available"] is None  # a NULL in the newer poll overwrites
    assert hist["PARIS-101"]["bicycle_available"] == 10


def test_upsert_never_deletes_and_key_check(spark):
    old = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    new = spark.createDataFrame([("a", None), ("c", 3)], "k string, v int")
    got = dict(upsert(old, new, ["k"]).collect())
    assert got == {"a": None, "b": 2, "c": 3}
    dup = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "k string, v int")
    assert key_violations(dup, ["k"]).count() == 2


def test_station_dimension_needs_no_history(spark):
    """The newest record of each station is found without deriving every day first."""
    rows = [("100", name, "Paris", "75056", (2.25, 48.75), "OUI", 20, 15, 5, "2024-12-02T05:00:00+00:00", at)
            for name, at in (("old", T0), ("new", T1 + dt.timedelta(days=1)), ("noon", T1))]
    raws = {"paris_station_rows": paris(spark, rows),
            "nantes_station_rows": spark.createDataFrame(
                [("7", "quay", "Nantes", None, None, "OPEN", 9, 4, 5, None, at) for *_, at in rows], NANTES_SCHEMA),
            "commune_rows": spark.createDataFrame([("75056", "Paris", 9, at) for *_, at in rows],
                                                  "code string, nom string, population bigint, fetched_at timestamp_ntz")}
    dim = WarehouseModel(raws).dim_station
    assert sorted((r["id"], r["name"]) for r in dim.collect()) == [("NANTES-7", "quay"), ("PARIS-100", "new")]
    plan = dim._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(stationcode" in plan and "created_date" not in plan.split("hashpartitioning(stationcode")[1][:40]
    assert "hashpartitioning(id" not in plan


def test_facts_are_made_where_the_polls_of_a_day_lie(spark, capsys):
    rows = [("100", "A", "Paris", city, None, "OUI", 20, 15, bikes, None, at)
            for city, bikes, at in (("75056", 1, T0), ("75056", 2, T1), ("93066", 3, T1 + dt.timedelta(hours=1)))]
    register = spark.createDataFrame([("75056", T0), ("93066", T1)], "code string, fetched_at timestamp_ntz")
    facts = S.fact_over_runs(C.feed_batches(paris(spark, rows), PARIS, None), register)
    facts.explain()
    # Polls outnumber the register by far, so they are shuffled once and the register travels to them.
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(" in line]
    assert len([line for line in shuffles if "created_date#" in line]) == 1
    assert sorted((r["city_id"], r["bicycle_available"]) for r in facts.collect()) == [("75056", 2), ("93066", 3)]


def test_a_commune_counts_on_the_days_that_list_it_and_from_when_they_do(spark):
    # Three days with two polls each; the register lacks the commune on the second, and at first on the third.
    polls = [at + dt.timedelta(days=d) for d in range(3) for at in (T0, T1)]
    register = spark.createDataFrame([("1", at) for at in polls] + [("2", polls[0]), ("2", polls[5])],
                                     "code string, fetched_at timestamp_ntz")
    rows = [(station, "A", "Paris", city, None, "OUI", 20, 15, 5, None, at)
            for station, city, ats in (("stays", "2", polls), ("leaves", "2", polls[::2]), ("leaves", "1", polls[1::2]))
            for at in ats]
    facts = S.fact_over_runs(C.feed_batches(paris(spark, rows), PARIS, None), register)
    found = {(r["station_id"], r["created_date"].day) for r in facts.where("city_id = '2'").collect()}
    assert found == {("PARIS-stays", 2), ("PARIS-leaves", 2), ("PARIS-stays", 4)}


def test_stored_records_lie_in_files_of_their_own_day(spark):
    days = [dt.date(2024, 12, d) for d in (2, 3, 4)]
    rows = spark.createDataFrame([(str(n), days[n % 3]) for n in range(12)], "id string, created_date date").coalesce(1)
    kept = stored(rows, "records", "created_date")
    files = kept.groupBy(F.input_file_name()).agg(F.count_distinct("created_date").alias("days")).collect()
    assert [r["days"] for r in files] == [1, 1, 1]
    assert sorted(map(tuple, kept.select("id", "created_date").collect())) == sorted(map(tuple, rows.collect()))


@pytest.mark.parametrize("report", [q.bikes_by_station])
def test_reports_shuffle_the_polls_of_each_feed_once(spark, tmp_path, capsys, report):
    times = [T0, T1, T1 + dt.timedelta(days=1)]
    tables = {
        "paris_station_rows": paris(spark, [("100", "A", "Paris", "75056", (2.25, 48.75), "OUI", 20, 15, 5, None, at) for at in times]),
        "nantes_station_rows": spark.createDataFrame(
            [("7", "quay", "Paris", None, None, "OPEN", 9, 4, 5, None, at) for at in times], NANTES_SCHEMA),
        "commune_rows": spark.createDataFrame([("75056", "Paris", 9, at) for at in times],
                                              "code string, nom string, population bigint, fetched_at timestamp_ntz")}
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    found = report(spark, str(tmp_path))
    found.collect()
    found.explain()
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    shuffles = [line for line in final.splitlines() if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]
    assert len(shuffles) == 2


def test_records_of_a_day_are_not_sorted_before_they_are_shuffled(spark, capsys):
    rows = paris(spark, [("100", "A", "Paris", "75056", None, "OUI", 20, 15, 5, None, T0)])
    nantes = spark.createDataFrame([("7", "quay", "Nantes", None, None, "OPEN", 9, 4, 5, None, T0)], NANTES_SCHEMA)
    C.day_records({"paris_station_rows": rows, "nantes_station_rows": nantes}, None).explain()
    # A sort before the shuffle would hold a whole input file's rows in one task.
    for feed in capsys.readouterr().out.split("Exchange hashpartitioning(")[1:]:
        assert "Sort" not in feed.split("Scan")[0]
