"""SQL access to a stored warehouse: the six tables as temporary views under their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostat.sources import warehouse as W

# How full each city's stations were on the last load day, fullest city first.
DEFAULT_WAREHOUSE_SQL = """
WITH last_day AS (
    SELECT * FROM fact_station_statement
    WHERE created_date = (SELECT max(created_date) FROM fact_station_statement)
)
SELECT city.id AS city_code, city.name AS city, count(*) AS stations_read,
       sum(reading.bicycle_available) AS bikes, sum(station.capacitty) AS capacity,
       round(100.0 * sum(reading.bicycle_available) / nullif(sum(station.capacitty), 0), 1) AS percent_full
FROM last_day AS reading
JOIN dim_station AS station ON station.id = reading.station_id
JOIN dim_city AS city ON city.id = reading.city_id
GROUP BY city.id, city.name
ORDER BY percent_full DESC NULLS LAST, city_code
"""


def register_views(spark: SparkSession, wh: W.Warehouse) -> None:
    """Register the six tables, as the latest completed load left them."""
    for table in W.TABLES:
        wh.table(table).createOrReplaceTempView(table)


def run_sql(spark: SparkSession, wh: W.Warehouse, sql: str) -> DataFrame:
    """Run ``sql`` over the registered tables; the result is a lazy DataFrame."""
    register_views(spark, wh)
    return spark.sql(sql)
