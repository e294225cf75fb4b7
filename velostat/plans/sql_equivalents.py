"""Plain SQL statements of what the jobs compute, runnable by DuckDB over the raw tables.

They restate each job's rules the most direct way (window ranks, ASOF joins,
a brute-force replay of every run) and serve as an independent check of the
Spark plans. Views expected: ``paris_station_rows``, ``nantes_station_rows``,
``commune_rows`` and ``feed_fetches``.
"""

from __future__ import annotations

# Dated city history: latest poll of the day per code; within a poll the
# greatest population (NULL last), then the greatest name.
_CITY = """
city AS (
  SELECT code AS id, nom AS name, CAST(population AS INTEGER) AS nb_inhabitants,
         CAST(fetched_at AS DATE) AS created_date
  FROM commune_rows
  QUALIFY row_number() OVER (
    PARTITION BY code, CAST(fetched_at AS DATE)
    ORDER BY fetched_at DESC, population DESC NULLS LAST, nom DESC NULLS LAST) = 1
),
lookup_day AS (
  SELECT lower(name) AS name_key, created_date, max(id) AS city_code
  FROM city WHERE name IS NOT NULL GROUP BY ALL
)"""

# One record per poll and station of each feed, repeats resolved.
_PARIS = """
paris AS (
  SELECT 'PARIS-' || stationcode AS id, stationcode AS code, name,
         nom_arrondissement_communes AS city_name, code_insee_commune AS city_code,
         CAST(NULL AS VARCHAR) AS address,
         CAST(coordonnees_geo.lon AS FLOAT) AS longitude,
         CAST(coordonnees_geo.lat AS FLOAT) AS latitude,
         is_installed AS status, CAST(capacity AS INTEGER) AS capacitty,
         CAST(numdocksavailable AS INTEGER) AS bicycle_docks_available,
         CAST(numbikesavailable AS INTEGER) AS bicycle_available,
         TRY_CAST(substr(duedate, 1, 10) AS DATE) AS last_statement_date,
         CAST(fetched_at AS DATE) AS created_date, fetched_at
  FROM paris_station_rows
  WHERE stationcode IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY fetched_at, stationcode
    ORDER BY TRY_CAST(duedate AS TIMESTAMPTZ) DESC NULLS LAST,
             name DESC NULLS LAST, nom_arrondissement_communes DESC NULLS LAST,
             code_insee_commune DESC NULLS LAST, coordonnees_geo IS NULL,
             coordonnees_geo.lon DESC NULLS LAST, coordonnees_geo.lat DESC NULLS LAST,
             is_installed DESC NULLS LAST, capacity DESC NULLS LAST,
             numdocksavailable DESC NULLS LAST, numbikesavailable DESC NULLS LAST,
             duedate DESC NULLS LAST) = 1
)"""

_NANTES = """
nantes_raw AS (
  SELECT 'NANTES-' || number AS id, number AS code, name,
         contract_name AS city_name, address,
         CAST(position.lon AS FLOAT) AS longitude,
         CAST(position.lat AS FLOAT) AS latitude,
         status, CAST(bike_stands AS INTEGER) AS capacitty,
         CAST(available_bike_stands AS INTEGER) AS bicycle_docks_available,
         CAST(available_bikes AS INTEGER) AS bicycle_available,
         TRY_CAST(substr(last_update, 1, 10) AS DATE) AS last_statement_date,
         CAST(fetched_at AS DATE) AS created_date, fetched_at
  FROM nantes_station_rows
  WHERE number IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY fetched_at, number
    ORDER BY TRY_CAST(last_update AS TIMESTAMPTZ) DESC NULLS LAST,
             name DESC NULLS LAST, contract_name DESC NULLS LAST,
             address DESC NULLS LAST, position IS NULL,
             position.lon DESC NULLS LAST, position.lat DESC NULLS LAST,
             status DESC NULLS LAST, bike_stands DESC NULLS LAST,
             available_bike_stands DESC NULLS LAST, available_bikes DESC NULLS LAST,
             last_update DESC NULLS LAST) = 1
),
nantes AS (
  SELECT n.id, n.code, n.name, n.city_name, l.city_code, n.address, n.longitude,
         n.latitude, n.status, n.capacitty, n.bicycle_docks_available,
         n.bicycle_available, n.last_statement_date, n.created_date, n.fetched_at
  FROM (SELECT *, lower(city_name) AS name_key FROM nantes_raw) n
  ASOF LEFT JOIN lookup_day l
    ON n.name_key = l.name_key AND n.created_date >= l.created_date
)"""

_RECORDS = f"""
{_PARIS},
{_NANTES},
polls AS (
  SELECT id, code, name, city_name, city_code, address, longitude, latitude, status,
         capacitty, bicycle_docks_available, bicycle_available, last_statement_date,
         created_date, fetched_at FROM paris
  UNION ALL
  SELECT id, code, name, city_name, city_code, address, longitude, latitude, status,
         capacitty, bicycle_docks_available, bicycle_available, last_statement_date,
         created_date, fetched_at FROM nantes
),
day_rec AS (
  SELECT * FROM polls
  QUALIFY row_number() OVER (PARTITION BY id, created_date ORDER BY fetched_at DESC) = 1
),
station_hist AS (
  SELECT id, code, name, city_name, city_code, address, longitude, latitude, status,
         created_date, capacitty FROM day_rec
),
statement_hist AS (
  SELECT id AS station_id, bicycle_docks_available, bicycle_available,
         last_statement_date, created_date FROM day_rec
)"""

# The fact table replayed run by run: after run r, each station's current
# record of the statement history's newest day joins a city listed in the
# city history's newest day by r; rows replace on (station, city, day).
_FACT = """
runs AS (
  SELECT DISTINCT fetched_at AS run_at FROM (
    SELECT fetched_at FROM commune_rows UNION ALL
    SELECT fetched_at FROM paris_station_rows UNION ALL
    SELECT fetched_at FROM nantes_station_rows)
),
run_days AS (
  SELECT r.run_at,
         (SELECT max(created_date) FROM polls p WHERE p.fetched_at <= r.run_at) AS rec_day,
         (SELECT max(CAST(fetched_at AS DATE)) FROM commune_rows c
           WHERE c.fetched_at <= r.run_at) AS city_day
  FROM runs r
),
state AS (
  SELECT d.run_at, p.*
  FROM run_days d JOIN polls p ON p.created_date = d.rec_day AND p.fetched_at <= d.run_at
  QUALIFY row_number() OVER (PARTITION BY d.run_at, p.id ORDER BY p.fetched_at DESC) = 1
),
listed AS (
  SELECT DISTINCT d.run_at, c.code
  FROM run_days d JOIN commune_rows c
    ON CAST(c.fetched_at AS DATE) = d.city_day AND c.fetched_at <= d.run_at
),
emitted AS (
  SELECT s.run_at, s.id AS station_id, s.city_code AS city_id,
         s.bicycle_docks_available, s.bicycle_available,
         CAST(s.last_statement_date AS TIMESTAMP) AS last_statement_date,
         CAST(s.run_at AS DATE) AS created_date
  FROM state s JOIN listed l ON l.run_at = s.run_at AND l.code = s.city_code
  WHERE s.city_code IS NOT NULL AND coalesce(TRY_CAST(s.city_code AS INTEGER) <> 0, true)
),
fact AS (
  SELECT station_id, city_id, bicycle_docks_available, bicycle_available,
         last_statement_date, created_date
  FROM emitted
  QUALIFY row_number() OVER (PARTITION BY station_id, city_id, created_date
                             ORDER BY run_at DESC) = 1
),
dim_city AS (
  SELECT id, name, nb_inhabitants FROM city
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_date DESC) = 1
),
dim_station AS (
  SELECT id, code, name, address, longitude, latitude, status, capacitty FROM station_hist
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_date DESC) = 1
)"""

_ALL = f"WITH {_CITY},\n{_RECORDS},\n{_FACT}\n"


CITY_HISTORY = _ALL + "SELECT id, name, nb_inhabitants, created_date FROM city"

CITY_CODE_LOOKUP = _ALL + """
SELECT name_key, arg_max(city_code, created_date) AS city_code FROM lookup_day GROUP BY name_key"""

STATIONS_BY_CODE = _ALL + """
SELECT id, code, name, city_name, city_code, address, longitude, latitude, status,
       created_date, capacitty, fetched_at FROM paris"""

STATIONS_BY_NAME = _ALL + """
SELECT id, code, name, city_name, city_code, address, longitude, latitude, status,
       created_date, capacitty, fetched_at FROM nantes"""

STATEMENTS_PARIS = _ALL + """
SELECT id AS station_id, bicycle_docks_available, bicycle_available, last_statement_date,
       created_date, fetched_at FROM paris"""

STATEMENTS_NANTES = _ALL + """
SELECT id AS station_id, bicycle_docks_available, bicycle_available, last_statement_date,
       created_date, fetched_at FROM nantes"""

STATION_HISTORY = _ALL + "SELECT * FROM station_hist"

STATEMENT_HISTORY = _ALL + "SELECT * FROM statement_hist"

LATEST_SNAPSHOT = _ALL + """
SELECT * FROM station_hist WHERE created_date = (SELECT max(created_date) FROM station_hist)"""

STATION_PREVIEW = _ALL + """
SELECT * FROM station_hist WHERE created_date = (SELECT max(created_date) FROM station_hist)
ORDER BY id LIMIT 5"""

DIM_CITY = _ALL + "SELECT * FROM dim_city"

DIM_STATION = _ALL + "SELECT * FROM dim_station"

DIM_STATION_AS_OF = _ALL + """
SELECT id, code, name, address, longitude, latitude, status, capacitty FROM station_hist
WHERE created_date <= DATE '2024-10-31'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_date DESC) = 1"""

FACT_UPSERT = _ALL + "SELECT * FROM fact"

DOCKS_BY_CITY_DAILY = _ALL + """
SELECT f.created_date, f.city_id, d.name,
       CAST(sum(f.bicycle_docks_available) AS BIGINT) AS free_docks,
       CAST(sum(f.bicycle_available) AS BIGINT) AS bikes,
       count(DISTINCT f.station_id) AS stations
FROM fact f LEFT JOIN dim_city d ON d.id = f.city_id
GROUP BY f.created_date, f.city_id, d.name"""

BIKES_BY_CITY_MEAN = _ALL + """
SELECT f.city_id, d.name, avg(f.bicycle_available) AS avg_bikes,
       avg(f.bicycle_docks_available) AS avg_free_docks, count(*) AS readings
FROM fact f LEFT JOIN dim_city d ON d.id = f.city_id
GROUP BY f.city_id, d.name"""

CITY_CAPACITY_TOTALS = _ALL + """
SELECT s.city_code AS city_id, d.name, count(*) AS stations, CAST(sum(s.capacitty) AS BIGINT) AS total_capacity
FROM (SELECT * FROM station_hist QUALIFY rank() OVER (ORDER BY created_date DESC) = 1) s
SEMI JOIN (SELECT * FROM city QUALIFY rank() OVER (ORDER BY created_date DESC) = 1) c ON c.id = s.city_code
LEFT JOIN dim_city d ON d.id = s.city_code
WHERE coalesce(TRY_CAST(s.city_code AS INTEGER) <> 0, true)
GROUP BY ALL"""

UNRESOLVED_STATION_CITIES = _ALL + """
SELECT s.id, s.city_name, s.city_code,
       CASE WHEN s.city_code IS NULL THEN 'null_code'
            WHEN TRY_CAST(s.city_code AS INTEGER) = 0 THEN 'zero_code'
            ELSE 'unknown_code' END AS reason
FROM station_hist s
WHERE s.created_date = (SELECT max(created_date) FROM station_hist)
  AND (s.city_code IS NULL OR TRY_CAST(s.city_code AS INTEGER) = 0
       OR s.city_code NOT IN (SELECT id FROM city
                              WHERE created_date = (SELECT max(created_date) FROM city)))"""

CITY_NAME_CONFLICTS = _ALL + """
SELECT k.name_key, k.codes, l.city_code AS chosen_code
FROM (SELECT lower(name) AS name_key, count(DISTINCT id) AS codes
      FROM city WHERE name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) > 1) k
LEFT JOIN (SELECT name_key, arg_max(city_code, created_date) AS city_code
           FROM lookup_day GROUP BY name_key) l ON l.name_key = k.name_key"""

STALE_READINGS = _ALL + """
SELECT station_id, created_date, last_statement_date,
       CAST(created_date - last_statement_date AS INTEGER) AS lag_days
FROM statement_hist WHERE last_statement_date < created_date"""

STATION_CHURN = _ALL + """
SELECT id, min(created_date) AS first_seen, max(created_date) AS last_seen,
       count(*) AS days_present,
       max(created_date) = (SELECT max(created_date) FROM station_hist) AS active_last_day
FROM station_hist GROUP BY id"""

EMPTY_FULL_STATIONS = _ALL + """
SELECT f.created_date, f.city_id, d.name,
       count(*) FILTER (WHERE bicycle_available = 0) AS empty,
       count(*) FILTER (WHERE bicycle_docks_available = 0) AS "full",
       count(*) AS readings
FROM fact f LEFT JOIN dim_city d ON d.id = f.city_id
GROUP BY f.created_date, f.city_id, d.name"""

OCCUPANCY_BY_CITY_DAY = _ALL + """
SELECT f.created_date, f.city_id,
       CAST(sum(f.bicycle_available) FILTER (WHERE f.bicycle_available IS NOT NULL
            AND s.capacitty IS NOT NULL) AS BIGINT) AS bikes,
       CAST(sum(s.capacitty) FILTER (WHERE f.bicycle_available IS NOT NULL
            AND s.capacitty IS NOT NULL) AS BIGINT) AS capacity,
       CASE WHEN sum(s.capacitty) FILTER (WHERE f.bicycle_available IS NOT NULL
                 AND s.capacitty IS NOT NULL) <> 0
            THEN sum(f.bicycle_available) FILTER (WHERE f.bicycle_available IS NOT NULL
                 AND s.capacitty IS NOT NULL)::DOUBLE
                 / sum(s.capacitty) FILTER (WHERE f.bicycle_available IS NOT NULL
                 AND s.capacitty IS NOT NULL) END AS occupancy
FROM fact f LEFT JOIN station_hist s ON s.id = f.station_id AND s.created_date = f.created_date
GROUP BY f.created_date, f.city_id"""

FACT_RECONCILIATION = _ALL + """
SELECT st.created_date, count(*) AS readings,
       coalesce((SELECT count(*) FROM fact f WHERE f.created_date = st.created_date), 0)
         AS fact_rows,
       coalesce((SELECT count(DISTINCT station_id) FROM fact f
                 WHERE f.created_date = st.created_date), 0) AS fact_stations,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM fact f WHERE f.created_date = st.created_date
            AND f.station_id = st.station_id)) AS unmatched
FROM statement_hist st GROUP BY st.created_date"""

COMMUNE_REGISTER_DELTA = _ALL + """
, days AS (
  SELECT created_date, lag(created_date) OVER (ORDER BY created_date) AS prev_day
  FROM (SELECT DISTINCT created_date FROM city)
)
SELECT d.created_date,
  (SELECT count(*) FROM city n WHERE n.created_date = d.created_date AND n.id NOT IN
     (SELECT id FROM city p WHERE p.created_date = d.prev_day)) AS added,
  (SELECT count(*) FROM city p WHERE p.created_date = d.prev_day AND p.id NOT IN
     (SELECT id FROM city n WHERE n.created_date = d.created_date)) AS removed,
  (SELECT count(*) FROM city n JOIN city p ON n.id = p.id AND p.created_date = d.prev_day
    WHERE n.created_date = d.created_date
      AND (n.name IS DISTINCT FROM p.name
           OR n.nb_inhabitants IS DISTINCT FROM p.nb_inhabitants)) AS revised
FROM days d WHERE d.prev_day IS NOT NULL""".replace("\n, days", ", days", 1)

STATUS_MIX_BY_CITY = _ALL + """
SELECT created_date, city_code, status, count(*) AS stations
FROM station_hist GROUP BY ALL"""

ORPHAN_FACTS = _ALL + """
SELECT f.station_id, f.city_id, f.created_date,
       CASE WHEN s.id IS NULL AND c.id IS NULL THEN 'both'
            WHEN s.id IS NULL THEN 'station' ELSE 'city' END AS missing
FROM fact f LEFT JOIN dim_station s ON s.id = f.station_id
LEFT JOIN dim_city c ON c.id = f.city_id
WHERE s.id IS NULL OR c.id IS NULL"""

DAILY_LOAD = _ALL + """
SELECT * FROM fact WHERE created_date = (SELECT max(CAST(run_at AS DATE)) FROM runs)"""

BACKFILL_REPLAY = _ALL + """
SELECT 'consolidate_city' AS table_name, count(*) AS "rows" FROM city
UNION ALL SELECT 'consolidate_station', count(*) FROM station_hist
UNION ALL SELECT 'consolidate_station_statement', count(*) FROM statement_hist
UNION ALL SELECT 'dim_city', count(*) FROM dim_city
UNION ALL SELECT 'dim_station', count(*) FROM dim_station
UNION ALL SELECT 'fact_station_statement', count(*) FROM fact"""

NULL_VIOLATIONS = """
SELECT 'paris_station_rows' AS table_name, fetched_at, count(*) AS null_keys
FROM paris_station_rows WHERE stationcode IS NULL GROUP BY fetched_at
UNION ALL
SELECT 'nantes_station_rows', fetched_at, count(*) FROM nantes_station_rows
WHERE number IS NULL GROUP BY fetched_at
UNION ALL
SELECT 'commune_rows', fetched_at, count(*) FROM commune_rows
WHERE code IS NULL GROUP BY fetched_at"""

DUPLICATE_KEYS = """
SELECT 'paris_station_rows' AS table_name, fetched_at, stationcode AS station_code,
       count(*) AS copies, count(DISTINCT p) AS distinct_records
FROM paris_station_rows p WHERE stationcode IS NOT NULL
GROUP BY fetched_at, stationcode HAVING count(*) > 1
UNION ALL
SELECT 'nantes_station_rows', fetched_at, number, count(*), count(DISTINCT n)
FROM nantes_station_rows n WHERE number IS NOT NULL
GROUP BY fetched_at, number HAVING count(*) > 1"""

RUN_VALIDATION = """
WITH runs AS (
  SELECT DISTINCT fetched_at AS run_at FROM (
    SELECT fetched_at FROM commune_rows UNION ALL
    SELECT fetched_at FROM paris_station_rows UNION ALL
    SELECT fetched_at FROM nantes_station_rows)
),
counts AS (
  SELECT 'communes' AS feed, fetched_at, count(*) AS records,
         count(*) FILTER (WHERE code IS NULL) AS null_keys
  FROM commune_rows GROUP BY fetched_at
  UNION ALL
  SELECT 'paris', fetched_at, count(*), count(*) FILTER (WHERE stationcode IS NULL)
  FROM paris_station_rows GROUP BY fetched_at
  UNION ALL
  SELECT 'nantes', fetched_at, count(*), count(*) FILTER (WHERE number IS NULL)
  FROM nantes_station_rows GROUP BY fetched_at
)
SELECT r.run_at, f.feed, coalesce(c.records, 0) AS records,
       coalesce(c.null_keys, 0) AS null_keys, coalesce(c.records, 0) > 0 AS ok
FROM runs r CROSS JOIN (VALUES ('communes'), ('paris'), ('nantes')) f(feed)
LEFT JOIN counts c ON c.fetched_at = r.run_at AND c.feed = f.feed"""

POLL_COMPLETENESS = """
WITH keys AS (
  SELECT DISTINCT 'paris' AS feed, fetched_at, stationcode AS k
  FROM paris_station_rows WHERE stationcode IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'nantes', fetched_at, number FROM nantes_station_rows WHERE number IS NOT NULL
),
polls AS (
  SELECT feed, fetched_at, lag(fetched_at) OVER (PARTITION BY feed ORDER BY fetched_at) AS prev
  FROM (SELECT DISTINCT feed, fetched_at FROM keys)
)
SELECT p.feed, p.fetched_at,
  (SELECT count(*) FROM keys k WHERE k.feed = p.feed AND k.fetched_at = p.fetched_at) AS stations,
  (SELECT count(*) FROM keys k WHERE k.feed = p.feed AND k.fetched_at = p.fetched_at
     AND NOT EXISTS (SELECT 1 FROM keys o WHERE o.feed = p.feed AND o.fetched_at = p.prev
                     AND o.k = k.k)) AS added,
  (SELECT count(*) FROM keys o WHERE o.feed = p.feed AND o.fetched_at = p.prev
     AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.feed = p.feed
                     AND k.fetched_at = p.fetched_at AND k.k = o.k)) AS dropped
FROM polls p"""

HISTORY_UPSERT = """
WITH keys AS (
  SELECT DISTINCT 'city' AS history, code AS k, fetched_at FROM commune_rows
  UNION ALL
  SELECT DISTINCT 'station', 'PARIS-' || stationcode, fetched_at FROM paris_station_rows
  WHERE stationcode IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'station', 'NANTES-' || number, fetched_at FROM nantes_station_rows
  WHERE number IS NOT NULL
),
runs AS (
  SELECT history, fetched_at AS run_at,
         row_number() OVER (PARTITION BY history, CAST(fetched_at AS DATE)
                            ORDER BY fetched_at) AS n
  FROM (SELECT DISTINCT history, fetched_at FROM keys)
),
effects AS (
  SELECT r.history, r.run_at,
    (SELECT count(*) FROM keys k WHERE k.history = r.history AND k.fetched_at = r.run_at
       AND EXISTS (SELECT 1 FROM keys e WHERE e.history = r.history AND e.k = k.k
                   AND CAST(e.fetched_at AS DATE) = CAST(r.run_at AS DATE)
                   AND e.fetched_at < r.run_at)) AS replaced,
    (SELECT count(*) FROM keys k WHERE k.history = r.history AND k.fetched_at = r.run_at
       AND NOT EXISTS (SELECT 1 FROM keys e WHERE e.history = r.history AND e.k = k.k
                   AND CAST(e.fetched_at AS DATE) = CAST(r.run_at AS DATE)
                   AND e.fetched_at < r.run_at)) AS inserted,
    (SELECT count(DISTINCT e.k) FROM keys e WHERE e.history = r.history
       AND CAST(e.fetched_at AS DATE) = CAST(r.run_at AS DATE) AND e.fetched_at < r.run_at
       AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.history = r.history
                       AND k.fetched_at = r.run_at AND k.k = e.k)) AS kept
  FROM runs r WHERE r.n > 1
)
SELECT * FROM effects
UNION ALL
SELECT 'statement', run_at, replaced, inserted, kept FROM effects WHERE history = 'station'"""

# Latest successful response per feed, day and page.
_LANDED = """
landed AS (
  SELECT feed, CAST(fetched_at AS DATE) AS landing_day, page, fetched_at, fetch_id, body
  FROM feed_fetches WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY feed, CAST(fetched_at AS DATE), page
                             ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
checked AS (
  SELECT feed, landing_day, page,
    CASE WHEN trim(body) = '' OR NOT coalesce(json_valid(trim(body)), false) THEN 'unparseable'
         WHEN json_type(trim(body)) <> 'ARRAY' THEN 'not_array'
         WHEN json_array_length(trim(body)) = 0 THEN 'empty'
         WHEN len(list_filter(json_extract(trim(body), '$[*]'),
                              lambda x: json_type(x) = 'OBJECT')) = json_array_length(trim(body))
              THEN 'records'
         ELSE 'not_array' END AS verdict,
    body
  FROM landed
)"""

RAW_LANDING = "WITH " + _LANDED + "\nSELECT feed, landing_day, page, fetched_at, fetch_id, body FROM landed"

PAYLOAD_VALIDATION = "WITH " + _LANDED + """
SELECT feed, landing_day, page, verdict,
       CAST(CASE WHEN verdict = 'records' THEN json_array_length(trim(body)) ELSE 0 END
            AS INTEGER) AS n_records,
       bool_and(verdict = 'records') OVER (PARTITION BY feed, landing_day) AS day_ok
FROM checked"""

FETCH_SUCCESS_RATES = "WITH " + _LANDED + """
, per_day AS (
  SELECT feed, CAST(fetched_at AS DATE) AS day, count(*) AS responses,
         count(*) FILTER (WHERE status = 200) AS successes,
         count(DISTINCT page) AS pages,
         count(DISTINCT page) FILTER (WHERE status = 200) AS pages_landed
  FROM feed_fetches GROUP BY 1, 2
),
loadable AS (
  SELECT feed, landing_day AS day, count(*) AS n FROM checked
  WHERE verdict = 'records' GROUP BY 1, 2
)
SELECT p.feed, p.day, p.responses, p.successes, p.pages, p.pages_landed,
       coalesce(l.n, 0) AS pages_loadable, p.successes::DOUBLE / p.responses AS success_rate
FROM per_day p LEFT JOIN loadable l ON l.feed = p.feed AND l.day = p.day"""

MISSING_PAGES = """
SELECT feed, CAST(fetched_at AS DATE) AS day, page, count(*) AS attempts,
       arg_max(status, (fetched_at, fetch_id)) AS last_status
FROM feed_fetches GROUP BY feed, CAST(fetched_at AS DATE), page
HAVING count(*) FILTER (WHERE status = 200) = 0"""

# Every pair of stations of a day.
NEAREST_ALTERNATIVE_STATION = _ALL + """
, needs AS (
  SELECT created_date, id, longitude::DOUBLE AS lon, latitude::DOUBLE AS lat, 'bike' AS need,
         bicycle_available AS n FROM day_rec
  UNION ALL
  SELECT created_date, id, longitude::DOUBLE, latitude::DOUBLE, 'dock', bicycle_docks_available FROM day_rec
),
pairs AS (
  SELECT a.created_date, a.id AS station_id, a.need, b.id AS alternative_id,
         2 * 6371000 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS distance_m
  FROM needs a JOIN needs b ON a.created_date = b.created_date AND a.need = b.need
  WHERE a.n = 0 AND b.n > 0 AND a.lat + a.lon + b.lat + b.lon IS NOT NULL
)
SELECT n.created_date, n.id AS station_id, n.need, p.alternative_id, p.distance_m
FROM needs n LEFT JOIN (SELECT * FROM pairs QUALIFY row_number() OVER (
    PARTITION BY created_date, station_id, need ORDER BY distance_m, alternative_id) = 1) p
  ON p.created_date = n.created_date AND p.station_id = n.id AND p.need = n.need
WHERE n.n = 0""".replace("\n, needs", ", needs", 1)

# One row per bike moved.
STATION_REBALANCING_NEEDS = _ALL + """
, steps AS (
  SELECT *, lag(bicycle_available) OVER w AS bikes_before, lag(bicycle_docks_available) OVER w AS docks_before
  FROM fact WINDOW w AS (PARTITION BY station_id, city_id ORDER BY created_date)
),
bikes AS (
  SELECT created_date, city_id, station_id, side,
         row_number() OVER (PARTITION BY created_date, city_id, side ORDER BY station_id) AS k
  FROM (
    SELECT created_date, city_id, station_id, 'needed' AS side, unnest(range(bicycle_docks_available // 2))
    FROM steps WHERE bicycle_available = 0 AND bikes_before = 0
    UNION ALL
    SELECT created_date, city_id, station_id, 'given', unnest(range(bicycle_available // 2))
    FROM steps WHERE bicycle_docks_available = 0 AND docks_before = 0)
)
SELECT coalesce(g.created_date, n.created_date) AS created_date, coalesce(g.city_id, n.city_id) AS city_id,
       g.station_id AS from_station, n.station_id AS to_station, count(*) AS bikes
FROM (SELECT * FROM bikes WHERE side = 'given') g
FULL JOIN (SELECT * FROM bikes WHERE side = 'needed') n
  ON g.created_date = n.created_date AND g.city_id = n.city_id AND g.k = n.k
GROUP BY ALL""".replace("\n, steps", ", steps", 1)

# Runs end where the day before lacks the station or has another count.
STATION_IDLE_SPANS = _ALL + """
, days AS (SELECT DISTINCT created_date, dense_rank() OVER (ORDER BY created_date) AS n FROM statement_hist),
marked AS (
  SELECT s.*, d.n, coalesce(lag(d.n) OVER w = d.n - 1 AND lag(bicycle_available) OVER w = bicycle_available, false) AS same
  FROM statement_hist s JOIN days d USING (created_date) WINDOW w AS (PARTITION BY station_id ORDER BY created_date)
),
runs_of AS (SELECT *, sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY station_id ORDER BY created_date) AS run FROM marked)
SELECT station_id, min(created_date) AS first_day, max(created_date) AS last_day, count(*) AS load_days,
       any_value(bicycle_available) AS bicycle_available, count(DISTINCT last_statement_date) AS reading_dates
FROM runs_of WHERE bicycle_available IS NOT NULL GROUP BY station_id, run HAVING count(*) > 1""".replace(
    "\n, days", ", days", 1)

READING_LAG_BY_FEED = """
WITH lags AS (
  SELECT feed, CAST(fetched_at AS DATE) AS day,
         CAST(floor(epoch(timezone('Europe/Paris', fetched_at)) - epoch(TRY_CAST(reading AS TIMESTAMPTZ))) AS BIGINT) AS lag
  FROM (SELECT 'paris' AS feed, fetched_at, duedate AS reading FROM paris_station_rows
        UNION ALL SELECT 'nantes', fetched_at, last_update FROM nantes_station_rows)
)
SELECT feed, day, count(lag) AS readings, count(*) - count(lag) AS unknown, min(lag) AS min_lag,
       quantile_disc(lag, 0.5) AS p50_lag, quantile_disc(lag, 0.9) AS p90_lag, quantile_disc(lag, 0.99) AS p99_lag,
       max(lag) AS max_lag, count(*) FILTER (WHERE lag >= 86400) AS day_old
FROM lags GROUP BY feed, day"""

# The feeds nest objects one level deep.
PAYLOAD_FIELD_PROFILE = "WITH " + _LANDED + """
, records AS (
  SELECT feed, landing_day, unnest(json_extract(trim(body), '$[*]')) AS r FROM checked WHERE verdict = 'records'
),
outer_fields AS (SELECT feed, landing_day, r, unnest(json_keys(r)) AS k FROM records),
typed AS (SELECT feed, landing_day, k AS field, r -> k AS v FROM outer_fields),
leaves AS (
  SELECT * FROM typed WHERE json_type(v) <> 'OBJECT'
  UNION ALL
  SELECT feed, landing_day, field || '.' || k, v -> k
  FROM (SELECT *, unnest(json_keys(v)) AS k FROM typed WHERE json_type(v) = 'OBJECT')
),
kinds AS (
  SELECT *, CASE json_type(v) WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean'
                 WHEN 'VARCHAR' THEN 'string' ELSE 'number' END AS kind FROM leaves
)
SELECT d.feed, d.landing_day, f.field, d.records, count(k.field) AS present,
       count(*) FILTER (WHERE k.field IS NOT NULL AND k.kind IS NULL) AS nulls,
       coalesce(list_sort(list(DISTINCT k.kind) FILTER (WHERE k.kind IS NOT NULL)), []) AS types
FROM (SELECT feed, landing_day, count(*) AS records FROM records GROUP BY ALL) d
JOIN (SELECT DISTINCT feed, field FROM leaves) f ON f.feed = d.feed
LEFT JOIN kinds k ON k.feed = d.feed AND k.landing_day = d.landing_day AND k.field = f.field
GROUP BY ALL"""

# Every fact of a station against every lost reading.
RECOVERED_FACTS = _ALL + """
SELECT s.station_id, s.created_date, f.city_id, f.created_date AS city_date, s.bicycle_docks_available,
       s.bicycle_available, s.last_statement_date
FROM (SELECT * FROM statement_hist ANTI JOIN fact USING (station_id, created_date)) s
LEFT JOIN fact f ON f.station_id = s.station_id
QUALIFY row_number() OVER (PARTITION BY s.station_id, s.created_date
  ORDER BY abs(f.created_date - s.created_date), f.created_date, f.city_id) = 1"""

# Each count other than 0 opens a group that also holds the zeros after it.
OUTAGE_ALERTS = _ALL + """
, counts AS (
    SELECT id, 'no_bikes' AS kind, fetched_at, bicycle_available AS n FROM (FROM paris UNION ALL BY NAME FROM nantes)
    UNION ALL
    SELECT id, 'no_docks', fetched_at, bicycle_docks_available FROM (FROM paris UNION ALL BY NAME FROM nantes)),
grouped AS (
    SELECT *, count(*) FILTER (n <> 0) OVER (PARTITION BY id, kind ORDER BY fetched_at) AS g
    FROM counts WHERE n IS NOT NULL),
spans AS (
    SELECT id, kind, min(fetched_at) FILTER (n = 0) AS started_at,
           lead(min(fetched_at)) OVER (PARTITION BY id, kind ORDER BY g) AS ended_at, count(*) FILTER (n = 0) AS readings
    FROM grouped GROUP BY id, kind, g)
SELECT id AS station_id, kind, started_at, ended_at, readings FROM spans WHERE readings > 0"""
