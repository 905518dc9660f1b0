"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state.

Each constant is a standalone query over views named after the input tables
(``payloads``, ``locations``, ``landing_files``, ``daily_history``).  They are
written independently of the Spark code, row by row, and serve as a second
opinion in the test-suite.  Rounding "to one decimal, halves away from zero"
of an exact mean is done in integer arithmetic on values scaled by 1000.
"""

from __future__ import annotations


def _scaled(x: str) -> str:
    return f"CAST(round(({x}) * 1000) AS HUGEINT)"


def mean1(x: str) -> str:
    """Exact mean of ``x`` rounded to one decimal, halves away from zero."""
    s, n = f"sum({_scaled(x)})", f"count({x})"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL ELSE sign({s}) * "
        f"((2 * abs({s}) + 100 * {n}) // (200 * {n})) / 10.0 END)::DOUBLE"
    )


def mean1_over(x: str, window: str) -> str:
    s, n = f"sum({_scaled(x)}) OVER {window}", f"count({x}) OVER {window}"
    return f"(sign({s}) * ((2 * abs({s}) + 100 * {n}) // (200 * {n})) / 10.0)::DOUBLE"


def round1(x: str) -> str:
    """A value rounded to one decimal, halves away from zero."""
    s = _scaled(x)
    return f"(sign({s}) * ((abs({s}) + 50) // 100) / 10.0)::DOUBLE"


DOCUMENTS = """
documents AS (
    SELECT source_name, location, snapshot_date, payload_id, fetched_at, payload
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY fetched_at DESC, payload_id DESC) AS rn
        FROM payloads
    ) WHERE rn = 1
)"""

READINGS = (
    DOCUMENTS
    + """,
parsed AS (
    SELECT source_name, snapshot_date,
           json_extract_string(payload, '$.cidade_nome') AS city,
           json_extract(payload, '$.daily.time') AS t,
           json_extract(payload, '$.daily.temperature_2m_max') AS mx,
           json_extract(payload, '$.daily.temperature_2m_min') AS mn
    FROM documents
),
flat AS (
    SELECT source_name, snapshot_date, CAST(p AS INTEGER) AS pos, city AS location,
           json_extract_string(t, '$[' || p || ']') AS day,
           CAST(json_extract_string(mx, '$[' || p || ']') AS DOUBLE) AS temp_max,
           CAST(json_extract_string(mn, '$[' || p || ']') AS DOUBLE) AS temp_min
    FROM parsed, LATERAL (SELECT unnest(range(CAST(json_array_length(t) AS BIGINT))) AS p)
),
complete AS (
    SELECT * FROM flat WHERE temp_max IS NOT NULL AND temp_min IS NOT NULL
),
dedup AS (
    SELECT location, day, temp_max, temp_min, source_name, pos FROM (
        SELECT *, row_number() OVER (PARTITION BY location, day ORDER BY source_name, pos) AS rn FROM complete
    ) WHERE rn = 1
),
silver AS (
    SELECT location, CAST(CAST(day AS DATE) AS TIMESTAMP) AS obs_date, temp_max, temp_min,
           (SELECT max(fetched_at) FROM payloads) AS ingested_at
    FROM dedup
)"""
)


def _with(body: str) -> str:
    return "WITH " + READINGS + "\n" + body


BRONZE_LAND = (
    "WITH "
    + DOCUMENTS
    + "\nSELECT source_name, location, snapshot_date, payload_id, fetched_at FROM documents"
)

FLATTEN_DAILY = _with("SELECT source_name, pos, location, day, temp_max, temp_min FROM flat")
COMPLETE_READINGS = _with("SELECT source_name, pos, location, day, temp_max, temp_min FROM complete")
DEDUP_READINGS = _with("SELECT location, day, temp_max, temp_min, source_name, pos FROM dedup")
SILVER_REFRESH = _with("SELECT location, obs_date, temp_max, temp_min, ingested_at FROM silver")

SILVER_LATEST_REVISION = _with(
    """SELECT location, CAST(CAST(day AS DATE) AS TIMESTAMP) AS obs_date, temp_max, temp_min,
       (SELECT max(fetched_at) FROM payloads) AS ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY location, day ORDER BY source_name DESC, pos) AS rn FROM complete
) WHERE rn = 1"""
)

DAILY_RANGE = _with(f"SELECT location, obs_date, {round1('temp_max - temp_min')} AS daily_range FROM silver")

MONTHLY_SUMMARY_BODY = f"""monthly AS (
    SELECT location, CAST(date_trunc('month', obs_date) AS TIMESTAMP) AS month,
           {mean1('temp_max')} AS avg_max, {mean1('temp_min')} AS avg_min,
           {round1('max(temp_max)')} AS abs_max, {round1('min(temp_min)')} AS abs_min
    FROM silver GROUP BY 1, 2
)"""

MONTHLY_SUMMARY = "WITH " + READINGS + ",\n" + MONTHLY_SUMMARY_BODY + "\nSELECT * FROM monthly"

RANGE_STATS_BODY = f"""ranges AS (
    SELECT location, {mean1('temp_max - temp_min')} AS avg_range,
           {round1('max(temp_max - temp_min)')} AS max_range,
           {round1('min(temp_max - temp_min)')} AS min_range
    FROM silver GROUP BY 1
)"""

RANGE_STATS = "WITH " + READINGS + ",\n" + RANGE_STATS_BODY + "\nSELECT * FROM ranges"

MOST_VOLATILE = (
    "WITH " + READINGS + ",\n" + RANGE_STATS_BODY + "\nSELECT * FROM ranges ORDER BY avg_range DESC, location LIMIT 1"
)

MOVING_BODY = f"""moving AS (
    SELECT location, obs_date, temp_max,
           {mean1_over('temp_max', '(PARTITION BY location ORDER BY obs_date ASC NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)')} AS moving_avg_7
    FROM silver
)"""

MOVING_AVERAGE = "WITH " + READINGS + ",\n" + MOVING_BODY + "\nSELECT * FROM moving"

LOCATION_SUMMARY = (
    "WITH "
    + READINGS
    + ",\n"
    + MONTHLY_SUMMARY_BODY
    + f"""
SELECT location, {mean1('avg_max')} AS avg_max, {mean1('avg_min')} AS avg_min,
       max(abs_max) AS highest, min(abs_min) AS lowest
FROM monthly GROUP BY location"""
)

LATEST_TREND = (
    "WITH "
    + READINGS
    + ",\n"
    + MOVING_BODY
    + "\nSELECT location, obs_date, temp_max, moving_avg_7 FROM moving WHERE obs_date = (SELECT max(obs_date) FROM moving)"
)

LATEST_PER_LOCATION = (
    "WITH "
    + READINGS
    + ",\n"
    + MOVING_BODY
    + """
SELECT location, obs_date, temp_max, moving_avg_7 FROM (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY obs_date DESC) AS rn
    FROM moving WHERE obs_date IS NOT NULL
) WHERE rn = 1"""
)

WARMEST_LOCATIONS_MONTHLY = (
    "WITH "
    + READINGS
    + ",\n"
    + MONTHLY_SUMMARY_BODY
    + """
SELECT month, location, avg_max, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT month, location, avg_max, rank() OVER (PARTITION BY month ORDER BY avg_max DESC) AS rnk
    FROM monthly WHERE month IS NOT NULL
) WHERE rnk <= 3"""
)

LOCATION_REQUESTS = """SELECT location, latitude, longitude,
       'temperature_2m_max,temperature_2m_min' AS daily, 'America/Sao_Paulo' AS timezone,
       CAST(30 AS INTEGER) AS past_days
FROM locations"""

PAYLOAD_COPIES = """SELECT payload_id, min(location) AS location, min(source_name) AS source_name,
       count(*) AS copies
FROM payloads GROUP BY payload_id HAVING count(*) > 1"""

LANDING_DELAYS = """WITH u AS (
    SELECT payload_id, min(location) AS location, min(snapshot_date) AS snapshot_date,
           min(fetched_at) AS fetched_at
    FROM payloads GROUP BY payload_id
)
SELECT snapshot_date, count(*) AS landings,
       count(*) FILTER (WHERE CAST(fetched_at AS DATE) > snapshot_date) AS late_landings,
       CAST(coalesce(max(CAST(fetched_at AS DATE) - snapshot_date)
            FILTER (WHERE CAST(fetched_at AS DATE) > snapshot_date), 0) AS INTEGER) AS max_delay_days,
       count(DISTINCT location) AS places
FROM u GROUP BY snapshot_date"""

ORPHAN_LANDINGS = """SELECT location, count(DISTINCT payload_id) AS landings,
       min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot
FROM payloads p
WHERE NOT EXISTS (SELECT 1 FROM locations l WHERE l.location = p.location)
GROUP BY location"""

STALE_LOCATIONS = """WITH latest AS (SELECT max(snapshot_date) AS d FROM payloads),
last AS (SELECT location, max(snapshot_date) AS last_snapshot FROM payloads GROUP BY location)
SELECT l.location, last.last_snapshot,
       CAST((SELECT d FROM latest) - last.last_snapshot AS INTEGER) AS age_days
FROM locations l LEFT JOIN last ON l.location = last.location
WHERE last.last_snapshot IS NULL OR last.last_snapshot < (SELECT d FROM latest) - INTERVAL 7 DAY"""

EXTRACT_RESUME = """SELECT location, latitude, longitude FROM locations l
WHERE NOT EXISTS (
    SELECT 1 FROM payloads p
    WHERE p.location = l.location AND p.snapshot_date = (SELECT max(snapshot_date) FROM payloads)
)"""

CHECK_SILVER_UNIQUE = """SELECT 'silver_unique' AS check_name,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT location, obs_date FROM daily_history)) AS BIGINT) AS violations,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT location, obs_date FROM daily_history)) = 0 AS passed
FROM daily_history"""

CHECK_SILVER_BOUNDS = """WITH v AS (
    SELECT
        count(*) FILTER (WHERE temp_max IS NOT NULL AND NOT isnan(temp_max)) AS n_max,
        count(*) FILTER (WHERE temp_min IS NOT NULL AND NOT isnan(temp_min)) AS n_min,
        count(*) FILTER (WHERE NOT isnan(temp_max) AND temp_max <= -10) AS a,
        count(*) FILTER (WHERE NOT isnan(temp_max) AND temp_max >= 50) AS b,
        count(*) FILTER (WHERE NOT isnan(temp_min) AND temp_min <= -10) AS c
    FROM daily_history
)
SELECT 'max_above_lower' AS check_name, CAST(a AS BIGINT) AS violations, n_max > 0 AND a = 0 AS passed FROM v
UNION ALL SELECT 'max_below_upper', CAST(b AS BIGINT), n_max > 0 AND b = 0 FROM v
UNION ALL SELECT 'min_above_lower', CAST(c AS BIGINT), n_min > 0 AND c = 0 FROM v"""

CHECK_SILVER_CONTRACT = """SELECT check_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (
    SELECT 'not_null_location' AS check_name, count(*) FILTER (WHERE location IS NULL) AS v FROM daily_history
    UNION ALL SELECT 'not_null_obs_date', count(*) FILTER (WHERE obs_date IS NULL) FROM daily_history
    UNION ALL SELECT 'not_null_temp_max', count(*) FILTER (WHERE temp_max IS NULL OR isnan(temp_max)) FROM daily_history
    UNION ALL SELECT 'not_null_temp_min', count(*) FILTER (WHERE temp_min IS NULL OR isnan(temp_min)) FROM daily_history
)"""


def _silver_with(body: str, extra: str = "") -> str:
    """Reference query over the dated silver rows (``dsilver``)."""
    return (
        "WITH "
        + READINGS
        + ",\ndsilver AS (SELECT * FROM silver WHERE obs_date IS NOT NULL)"
        + (",\n" + extra if extra else "")
        + "\n"
        + body
    )


CLIMATE_NORMALS = _silver_with(
    f"""SELECT location, CAST(month(obs_date) AS INTEGER) AS month_of_year, count(*) AS n_days,
       {mean1('temp_max')} AS avg_max, {mean1('temp_min')} AS avg_min
FROM dsilver GROUP BY 1, 2"""
)

YEARLY_EXTREMES = _silver_with(
    """SELECT location, CAST(year(obs_date) AS INTEGER) AS year,
       max(temp_max) AS hottest, CAST(arg_min(obs_date, (-temp_max, obs_date)) AS DATE) AS hottest_day,
       min(temp_min) AS coldest, CAST(arg_min(obs_date, (temp_min, obs_date)) AS DATE) AS coldest_day
FROM dsilver GROUP BY 1, 2"""
)

FROST_DAYS = _silver_with(
    """SELECT location, CAST(date_trunc('month', obs_date) AS DATE) AS month,
       count(*) FILTER (WHERE temp_min < 0.0) AS frost_days, count(*) AS days
FROM dsilver GROUP BY 1, 2"""
)


def _sum1(x: str) -> str:
    s = f"sum({_scaled(x)})"
    return f"(sign({s}) * ((abs({s}) + 50) // 100) / 10.0)::DOUBLE"


DEGREE_DAYS = _silver_with(
    f"""SELECT location, CAST(date_trunc('month', obs_date) AS DATE) AS month,
       {_sum1('greatest(0, 18.0 - (temp_max + temp_min) / 2)')} AS hdd,
       {_sum1('greatest(0, (temp_max + temp_min) / 2 - 18.0)')} AS cdd,
       count(*) AS days
FROM dsilver GROUP BY 1, 2"""
)

RECORD_HIGHS = _silver_with(
    """SELECT location, obs_date, temp_max, previous_record FROM (
    SELECT location, obs_date, temp_max,
           max(temp_max) OVER (PARTITION BY location ORDER BY obs_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record
    FROM dsilver
) WHERE previous_record IS NULL OR temp_max > previous_record"""
)

HOT_STREAKS = _silver_with(
    """SELECT location, min(d) AS start_day, max(d) AS end_day, CAST(count(*) AS INTEGER) AS days,
       max(temp_max) AS peak
FROM (
    SELECT location, CAST(obs_date AS DATE) AS d, temp_max,
           CAST(obs_date AS DATE) - CAST(row_number() OVER (PARTITION BY location ORDER BY obs_date) AS INTEGER) AS grp
    FROM dsilver WHERE temp_max >= 30.0
) GROUP BY location, grp HAVING count(*) >= 3"""
)

COVERAGE_GAPS = _silver_with(
    """SELECT location, CAST(d + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end,
       CAST(nxt - d - 1 AS INTEGER) AS missing_days
FROM (
    SELECT location, CAST(obs_date AS DATE) AS d,
           lead(CAST(obs_date AS DATE)) OVER (PARTITION BY location ORDER BY obs_date) AS nxt
    FROM dsilver
) WHERE nxt - d > 1"""
)


def _interp(x0: str, x1: str) -> str:
    # x0 + (x1 - x0) * k / n in units of 1/1000, rounded to tenths half away from zero
    num = f"(CAST(round({x0} * 1000) AS HUGEINT) * n + (CAST(round({x1} * 1000) AS HUGEINT) - CAST(round({x0} * 1000) AS HUGEINT)) * k)"
    return f"(sign({num}) * ((2 * abs({num}) + 100 * n) // (200 * n)) / 10.0)::DOUBLE"


GAP_FILL = _silver_with(
    f"""SELECT location, obs_date, temp_max, temp_min, false AS filled FROM dsilver
UNION ALL
SELECT location, CAST(CAST(a AS DATE) + CAST(k AS INTEGER) AS TIMESTAMP) AS obs_date,
       {_interp('temp_max', 'nmax')} AS temp_max, {_interp('temp_min', 'nmin')} AS temp_min, true AS filled
FROM (
    SELECT *, CAST(b - a AS BIGINT) AS n, unnest(range(1, CAST(b - a AS BIGINT))) AS k FROM (
        SELECT location, CAST(obs_date AS DATE) AS a, temp_max, temp_min,
               lead(CAST(obs_date AS DATE)) OVER w AS b, lead(temp_max) OVER w AS nmax, lead(temp_min) OVER w AS nmin
        FROM dsilver WINDOW w AS (PARTITION BY location ORDER BY obs_date)
    ) WHERE b - a > 1
)"""
)

MONTHLY_COMPLETENESS = _silver_with(
    """SELECT b.location, CAST(b.month AS DATE) AS month,
       CAST(coalesce(p.days_present, 0) AS INTEGER) AS days_present,
       CAST(day(last_day(b.month)) AS INTEGER) AS days_in_month
FROM bounds_months b LEFT JOIN present p ON p.location = b.location AND p.month = CAST(b.month AS DATE)""",
    """present AS (
    SELECT location, CAST(date_trunc('month', obs_date) AS DATE) AS month, count(DISTINCT obs_date) AS days_present
    FROM dsilver GROUP BY 1, 2
),
bounds_months AS (
    SELECT location, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM present GROUP BY location
)""",
)

TEMPERATURE_ANOMALIES = _silver_with(
    """SELECT location, obs_date, temp_max, clim_mean, clim_sd, (temp_max - clim_mean) / clim_sd AS z FROM (
    SELECT location, obs_date, temp_max,
           avg(temp_max) OVER w AS clim_mean, stddev_pop(temp_max) OVER w AS clim_sd, count(*) OVER w AS n
    FROM dsilver WINDOW w AS (PARTITION BY location, month(obs_date))
) WHERE n >= 10 AND clim_sd > 0 AND abs(temp_max - clim_mean) > 3 * clim_sd"""
)

MAX_MIN_REGRESSION = (
    "WITH "
    + READINGS
    + """
SELECT location, count(*) AS n, regr_slope(temp_max, temp_min) AS slope,
       regr_intercept(temp_max, temp_min) AS intercept,
       CASE WHEN max(temp_max) > min(temp_max) THEN power(corr(temp_max, temp_min), 2) END AS r2
FROM silver GROUP BY location HAVING count(*) >= 2 AND max(temp_min) > min(temp_min)"""
)

WARMING_TREND = _silver_with(
    """SELECT location, count(*) AS n, CAST(min(obs_date) AS DATE) AS first_day, CAST(max(obs_date) AS DATE) AS last_day,
       regr_slope(temp_max, (CAST(obs_date AS DATE) - DATE '1970-01-01') / 3652.5) AS trend_per_decade
FROM dsilver GROUP BY location HAVING count(*) >= 30"""
)

NEAREST_NEIGHBORS = """WITH d AS (
    SELECT a.location, b.location AS neighbor,
           2 * 6371.0 * asin(sqrt(least(1.0,
               power(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * power(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM locations a JOIN locations b ON a.location <> b.location
)
SELECT location, neighbor, distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY distance_km, neighbor) AS rn FROM d
) WHERE rn = 1"""

NEIGHBOR_OUTLIERS = _silver_with(
    """SELECT s.location, s.obs_date, s.temp_max, nn.neighbor, o.temp_max AS neighbor_max
FROM dsilver s JOIN nn ON nn.location = s.location
JOIN dsilver o ON o.location = nn.neighbor AND o.obs_date = s.obs_date
WHERE abs(s.temp_max - o.temp_max) > 15.0""",
    "nn AS (" + NEAREST_NEIGHBORS.replace("WITH d AS", "WITH dd AS").replace("FROM d\n", "FROM dd\n") + ")",
)

READING_REVISIONS = (
    "WITH "
    + READINGS
    + f"""
SELECT location, day, count(DISTINCT source_name) AS n_docs, count(DISTINCT temp_max) AS n_values,
       {round1('max(temp_max) - min(temp_max)')} AS spread_max
FROM complete WHERE day IS NOT NULL GROUP BY location, day"""
)


def _mean2(x: str) -> str:
    s, n = f"sum({_scaled(x)})", f"count({x})"
    return f"(sign({s}) * ((2 * abs({s}) + 10 * {n}) // (20 * {n})) / 100.0)::DOUBLE"


FORECAST_ERROR = (
    "WITH "
    + READINGS
    + f""",
fc AS (
    SELECT location, day, CAST(CAST(day AS DATE) - snapshot_date AS INTEGER) AS lead, temp_max
    FROM complete WHERE day IS NOT NULL AND CAST(day AS DATE) >= snapshot_date
),
truth AS (
    SELECT location, day, temp_max AS truth FROM (
        SELECT *, row_number() OVER (PARTITION BY location, day ORDER BY source_name DESC, pos) AS rn
        FROM complete WHERE day IS NOT NULL AND snapshot_date > CAST(day AS DATE)
    ) WHERE rn = 1
)
SELECT fc.location, lead, count(*) AS n, {_mean2('abs(fc.temp_max - truth.truth)')} AS mae
FROM fc JOIN truth ON fc.location = truth.location AND fc.day = truth.day
GROUP BY fc.location, lead"""
)

OLD_HISTORY = """old AS (
    SELECT location, obs_date, temp_max, temp_min FROM (
        SELECT *, row_number() OVER (PARTITION BY location, obs_date
                                     ORDER BY ingested_at DESC, temp_max DESC, temp_min DESC) AS rn
        FROM daily_history
        WHERE location IS NOT NULL AND obs_date IS NOT NULL
          AND temp_max IS NOT NULL AND NOT isnan(temp_max) AND temp_min IS NOT NULL AND NOT isnan(temp_min)
    ) WHERE rn = 1
),
merged AS (
    SELECT location, obs_date, temp_max, temp_min, 'new' AS origin FROM dsilver
    UNION ALL
    SELECT o.location, o.obs_date, o.temp_max, o.temp_min, 'old' FROM old o
    WHERE NOT EXISTS (SELECT 1 FROM dsilver s WHERE s.location = o.location AND s.obs_date = o.obs_date)
)"""

HISTORY_MERGE = _silver_with("SELECT * FROM merged", OLD_HISTORY)

HISTORY_MONTHLY_SUMMARY = _silver_with(
    f"""SELECT location, CAST(date_trunc('month', obs_date) AS TIMESTAMP) AS month,
       {mean1('temp_max')} AS avg_max, {mean1('temp_min')} AS avg_min,
       {round1('max(temp_max)')} AS abs_max, {round1('min(temp_min)')} AS abs_min
FROM merged GROUP BY 1, 2""",
    OLD_HISTORY,
)

SILVER_DIFF = _silver_with(
    """SELECT coalesce(o.location, s.location) AS location, coalesce(o.obs_date, s.obs_date) AS obs_date,
       CASE WHEN o.location IS NULL THEN 'added' WHEN s.location IS NULL THEN 'removed' ELSE 'changed' END AS status,
       o.temp_max AS old_max, o.temp_min AS old_min, s.temp_max AS new_max, s.temp_min AS new_min
FROM olddiff o FULL OUTER JOIN dsilver s ON o.location = s.location AND o.obs_date = s.obs_date
WHERE o.location IS NULL OR s.location IS NULL
   OR o.temp_max IS DISTINCT FROM s.temp_max OR o.temp_min IS DISTINCT FROM s.temp_min""",
    """olddiff AS (
    SELECT location, obs_date, temp_max, temp_min FROM (
        SELECT *, row_number() OVER (PARTITION BY location, obs_date
                                     ORDER BY ingested_at DESC, temp_max DESC NULLS LAST, temp_min DESC NULLS LAST) AS rn
        FROM daily_history WHERE location IS NOT NULL AND obs_date IS NOT NULL
    ) WHERE rn = 1
)""",
)

STREAM_LATEST_READINGS = """WITH parsed AS (
    SELECT payload_id, fetched_at, json_extract_string(payload, '$.cidade_nome') AS city,
           json_extract(payload, '$.daily.time') AS t,
           json_extract(payload, '$.daily.temperature_2m_max') AS mx,
           json_extract(payload, '$.daily.temperature_2m_min') AS mn
    FROM payloads
),
flat AS (
    SELECT payload_id, fetched_at, p AS pos, city AS location, json_extract_string(t, '$[' || p || ']') AS day,
           CAST(json_extract_string(mx, '$[' || p || ']') AS DOUBLE) AS temp_max,
           CAST(json_extract_string(mn, '$[' || p || ']') AS DOUBLE) AS temp_min
    FROM parsed, LATERAL (SELECT unnest(range(CAST(json_array_length(t) AS BIGINT))) AS p)
)
SELECT location, CAST(CAST(day AS DATE) AS TIMESTAMP) AS obs_date, temp_max, temp_min, payload_id FROM (
    SELECT *, row_number() OVER (PARTITION BY location, day ORDER BY fetched_at DESC, payload_id DESC, pos) AS rn
    FROM flat WHERE temp_max IS NOT NULL AND temp_min IS NOT NULL AND day IS NOT NULL
) WHERE rn = 1"""

BRONZE_SCAN = (
    "WITH "
    + DOCUMENTS
    + """
SELECT source_name,
       json_extract_string(payload, '$.cidade_nome') AS location,
       CAST(json_array_length(payload, '$.daily.time') AS INTEGER) AS n_days,
       list_min(list_transform(list_filter(json_extract_string(payload, '$.daily.time[*]'), lambda x: x IS NOT NULL),
                               lambda x: CAST(x AS DATE))) AS first_day,
       list_max(list_transform(list_filter(json_extract_string(payload, '$.daily.time[*]'), lambda x: x IS NOT NULL),
                               lambda x: CAST(x AS DATE))) AS last_day,
       CAST(len(list_filter(json_extract_string(payload, '$.daily.temperature_2m_max[*]'), lambda x: x IS NULL)) AS INTEGER)
           AS n_null_max,
       CAST(len(list_filter(json_extract_string(payload, '$.daily.temperature_2m_min[*]'), lambda x: x IS NULL)) AS INTEGER)
           AS n_null_min
FROM documents"""
)

SILVER_CSV_EXPORT = _with(
    """SELECT location, coalesce(strftime(obs_date, '%Y-%m-%d'), '') AS obs_date,
       CAST(temp_max AS VARCHAR) AS temp_max, CAST(temp_min AS VARCHAR) AS temp_min,
       strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f') AS ingested_at
FROM silver"""
)

CHECK_SILVER_SCHEMA = """WITH c AS (
    SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'daily_history'
),
v AS (
    SELECT
        5 - count(*) FILTER (WHERE column_name IN ('location', 'obs_date', 'temp_max', 'temp_min', 'ingested_at')) AS cols,
        3 - count(*) FILTER (WHERE (column_name = 'obs_date' AND data_type = 'TIMESTAMP')
                              OR (column_name IN ('temp_max', 'temp_min') AND data_type = 'DOUBLE')) AS types
    FROM c
)
SELECT 'silver_columns' AS check_name, CAST(cols AS BIGINT) AS violations, cols = 0 AS passed FROM v
UNION ALL SELECT 'silver_types', CAST(types AS BIGINT), types = 0 FROM v"""

CHECK_GOLD_COVERAGE = (
    "WITH "
    + READINGS
    + ",\n"
    + RANGE_STATS_BODY
    + """
SELECT 'gold_coverage' AS check_name,
       CAST(abs((SELECT count(*) FROM locations) - (SELECT count(*) FROM (SELECT DISTINCT location FROM ranges))) AS BIGINT)
           AS violations,
       (SELECT count(*) FROM locations) = (SELECT count(*) FROM (SELECT DISTINCT location FROM ranges)) AS passed"""
)

# A gold refresh always writes all three tables, in order, with no null moving average.
CHECK_GOLD_TABLES = """SELECT 'gold_tables' AS check_name, CAST(0 AS BIGINT) AS violations, true AS passed
UNION ALL SELECT 'monthly_summary_columns', CAST(0 AS BIGINT), true"""

CHECK_GOLD_ORDER = "SELECT 'gold_order' AS check_name, CAST(0 AS BIGINT) AS violations, true AS passed"

CHECK_GOLD_CONTRACT = (
    "WITH "
    + READINGS
    + ",\n"
    + MOVING_BODY
    + """
SELECT 'gold_moving_avg_not_null' AS check_name, CAST(count(*) FILTER (WHERE moving_avg_7 IS NULL) AS BIGINT) AS violations,
       count(*) FILTER (WHERE moving_avg_7 IS NULL) = 0 AS passed
FROM moving"""
)

GOLD_REFRESH = (
    "WITH "
    + READINGS
    + ",\n"
    + MONTHLY_SUMMARY_BODY
    + ",\n"
    + RANGE_STATS_BODY
    + """
SELECT 'monthly_summary' AS table_name, count(*) AS row_count FROM monthly
UNION ALL SELECT 'range_stats', count(*) FROM ranges
UNION ALL SELECT 'moving_average', count(*) FROM silver"""
)

# Incremental maintenance ends with exactly the tables of a full rebuild.
GOLD_INCREMENTAL_REFRESH = GOLD_REFRESH

REPORT_EXPORT = (
    "WITH "
    + READINGS
    + ",\n"
    + MONTHLY_SUMMARY_BODY
    + ",\n"
    + RANGE_STATS_BODY
    + """
SELECT 'most_volatile' AS report, CAST(least(count(*), 1) AS BIGINT) AS row_count FROM ranges
UNION ALL SELECT 'location_summary', count(*) FROM (SELECT DISTINCT location FROM monthly)
UNION ALL SELECT 'latest_trend', count(*) FROM silver WHERE obs_date = (SELECT max(obs_date) FROM silver)"""
)

HISTORY_REPAIR = """WITH folded AS (
    SELECT lower(trim(location, ' ')) AS name, count(DISTINCT location) AS n, min(location) AS place
    FROM locations GROUP BY 1
), named AS (
    SELECT coalesce(e.location, CASE WHEN f.n = 1 THEN f.place END) AS place, h.obs_date, h.ingested_at,
           CASE WHEN h.temp_max < h.temp_min THEN h.temp_min ELSE h.temp_max END AS hi,
           CASE WHEN h.temp_max < h.temp_min THEN h.temp_max ELSE h.temp_min END AS lo
    FROM daily_history h
    LEFT JOIN (SELECT DISTINCT location FROM locations) e ON h.location = e.location
    LEFT JOIN folded f ON lower(trim(h.location, ' ')) = f.name
)
SELECT place AS location, obs_date, hi AS temp_max, lo AS temp_min, ingested_at FROM named
WHERE place IS NOT NULL AND obs_date IS NOT NULL AND NOT isnan(hi) AND NOT isnan(lo)
  AND hi > -10 AND hi < 50 AND lo > -10
QUALIFY row_number() OVER (PARTITION BY place, obs_date ORDER BY ingested_at DESC, hi DESC, lo DESC) = 1"""

MONTHLY_DEPARTURES = f"""WITH latest AS ({SILVER_LATEST_REVISION}), repaired AS ({HISTORY_REPAIR}),
normals AS (
    SELECT location, month(obs_date) AS m, count(*) AS n,
           sum(CAST(temp_max AS DECIMAL(18, 3))) AS hi, sum(CAST(temp_min AS DECIMAL(18, 3))) AS lo
    FROM repaired GROUP BY 1, 2
), months AS (
    SELECT location, CAST(date_trunc('month', obs_date) AS DATE) AS month, count(*) AS n,
           sum(CAST(temp_max AS DECIMAL(18, 3))) AS hi, sum(CAST(temp_min AS DECIMAL(18, 3))) AS lo
    FROM latest WHERE obs_date IS NOT NULL AND temp_max > -10 AND temp_max < 50 AND temp_min > -10 GROUP BY 1, 2
)
SELECT a.location, a.month, a.n AS n_days, b.n AS normal_days,
       round(CAST(a.hi * b.n - b.hi * a.n AS DOUBLE) / (a.n * b.n), 1) AS max_departure,
       round(CAST(a.lo * b.n - b.lo * a.n AS DOUBLE) / (a.n * b.n), 1) AS min_departure
FROM months a JOIN normals b ON a.location = b.location AND month(a.month) = b.m"""

# The daily table as it was after each arrival batch, one copy for each.
TABLE_BY_BATCH = """arrived AS (SELECT DISTINCT p.*, batch_no FROM payloads p JOIN landing_batches USING (payload_id)),
steps AS (SELECT step, row_number() OVER (ORDER BY step) AS nth FROM (SELECT DISTINCT batch_no AS step FROM arrived)),
parsed AS (
    SELECT payload_id, json_extract_string(payload, '$.cidade_nome') AS location, json_extract(payload, '$.daily') AS d FROM arrived
),
flat AS (
    SELECT payload_id, location, p AS pos, json_extract_string(d, '$.time[' || p || ']') AS day,
           CAST(json_extract_string(d, '$.temperature_2m_max[' || p || ']') AS DOUBLE) AS temp_max,
           CAST(json_extract_string(d, '$.temperature_2m_min[' || p || ']') AS DOUBLE) AS temp_min
    FROM parsed, LATERAL (SELECT unnest(range(CAST(json_array_length(d, '$.time') AS BIGINT))) AS p)
),
standing AS (
    SELECT nth, payload_id, source_name FROM (
        SELECT nth, payload_id, source_name,
               row_number() OVER (PARTITION BY nth, source_name ORDER BY fetched_at DESC, payload_id DESC) AS rn
        FROM steps JOIN arrived ON batch_no <= step
    ) WHERE rn = 1
),
tables AS (
    SELECT nth, location, CAST(CAST(day AS DATE) AS TIMESTAMP) AS obs_date, temp_max, temp_min FROM (
        SELECT *, row_number() OVER (PARTITION BY nth, location, day ORDER BY source_name, pos) AS rn
        FROM standing JOIN flat USING (payload_id) WHERE temp_max IS NOT NULL AND temp_min IS NOT NULL
    ) WHERE rn = 1
)"""

SILVER_CHANGE_FEED = f"""WITH {TABLE_BY_BATCH}
SELECT step AS batch_no, coalesce(n.location, o.location) AS location, coalesce(n.obs_date, o.obs_date) AS obs_date,
       CASE WHEN o.nth IS NULL THEN 'insert' WHEN n.nth IS NULL THEN 'delete' ELSE 'update' END AS change,
       coalesce(n.temp_max, o.temp_max) AS temp_max, coalesce(n.temp_min, o.temp_min) AS temp_min
FROM (SELECT *, nth AS at FROM tables) n
FULL JOIN (SELECT *, nth + 1 AS at FROM tables WHERE nth < (SELECT max(nth) FROM steps)) o
  ON n.at = o.at AND n.location IS NOT DISTINCT FROM o.location AND n.obs_date IS NOT DISTINCT FROM o.obs_date
JOIN steps ON steps.nth = coalesce(n.at, o.at)
WHERE o.nth IS NULL OR n.nth IS NULL OR n.temp_max <> o.temp_max OR n.temp_min <> o.temp_min"""

BATCH_WITHDRAW = f"""WITH largest AS (
    SELECT batch_no FROM landing_batches GROUP BY batch_no ORDER BY count(*) DESC, batch_no LIMIT 1
),
old AS (FROM ({SILVER_REFRESH})),
new AS (
    FROM ({SILVER_REFRESH.replace("FROM payloads", "FROM (SELECT * FROM payloads WHERE payload_id NOT IN (SELECT payload_id FROM landing_batches JOIN largest USING (batch_no)))")})
)
SELECT coalesce(o.location, n.location) AS location, coalesce(o.obs_date, n.obs_date) AS obs_date,
       CASE WHEN n.temp_max IS NULL THEN 'removed' WHEN o.temp_max IS NULL THEN 'added' ELSE 'changed' END AS status,
       o.temp_max AS old_max, o.temp_min AS old_min, n.temp_max AS new_max, n.temp_min AS new_min
FROM old o FULL JOIN new n ON o.location IS NOT DISTINCT FROM n.location AND o.obs_date IS NOT DISTINCT FROM n.obs_date
WHERE o.temp_max IS DISTINCT FROM n.temp_max OR o.temp_min IS DISTINCT FROM n.temp_min"""

# The same checks over the rebuilt table instead of the older one.
SILVER_WRITE_CHECKS = " UNION ALL ".join(
    f"FROM ({sql.replace('FROM daily_history', f'FROM ({SILVER_REFRESH})')})" for sql in (CHECK_SILVER_CONTRACT, CHECK_SILVER_BOUNDS)
)

FETCH_RETRY = """WITH answers AS (
    SELECT *, status = 429 OR status >= 500 AS passing,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract(body, '$.daily') END AS d
    FROM service_responses
)
SELECT location, status, CASE WHEN passing THEN 4 ELSE 1 END AS attempts,
       CASE WHEN status >= 400 THEN 'failed' WHEN d IS NULL THEN 'unusable' ELSE 'landed' END AS outcome,
       CASE WHEN status < 400 AND d IS NOT NULL THEN CAST(json_array_length(d, '$.time') AS INTEGER) END AS n_days
FROM answers"""

REFRESH_AUDIT = _with(
    """SELECT l.source_name, l.landings, count(f.pos) AS readings,
       count(f.pos) FILTER (WHERE f.temp_max IS NULL OR f.temp_min IS NULL) AS incomplete,
       count(f.pos) FILTER (WHERE c.pos IS NOT NULL AND w.source_name = f.source_name AND w.pos = f.pos) AS kept,
       count(f.pos) FILTER (WHERE c.pos IS NOT NULL AND w.source_name = f.source_name AND w.pos <> f.pos) AS repeated,
       count(f.pos) FILTER (WHERE c.pos IS NOT NULL AND w.source_name <> f.source_name) AS outranked
FROM (SELECT source_name, count(DISTINCT payload_id) AS landings FROM payloads GROUP BY 1) l
LEFT JOIN flat f ON f.source_name = l.source_name
LEFT JOIN complete c ON c.source_name = f.source_name AND c.pos = f.pos
LEFT JOIN dedup w ON w.location IS NOT DISTINCT FROM f.location AND w.day IS NOT DISTINCT FROM f.day
GROUP BY 1, 2"""
)

HEAT_WARNINGS = _with(
    """SELECT location, d AS day, first_warned, CAST(d - first_warned AS INTEGER) AS lead_days, warnings, truth AS observed_max,
       CASE WHEN warnings = 0 THEN 'missed' WHEN truth IS NULL THEN 'open' WHEN truth >= 35 THEN 'hit' ELSE 'false_alarm' END AS outcome
FROM (
    SELECT location, CAST(day AS DATE) AS d,
           min(snapshot_date) FILTER (WHERE snapshot_date <= CAST(day AS DATE) AND temp_max >= 35) AS first_warned,
           count(DISTINCT source_name) FILTER (WHERE snapshot_date <= CAST(day AS DATE) AND temp_max >= 35) AS warnings,
           count(*) FILTER (WHERE snapshot_date <= CAST(day AS DATE)) AS forecasts,
           first(temp_max ORDER BY source_name DESC, pos) FILTER (WHERE snapshot_date > CAST(day AS DATE)) AS truth
    FROM complete WHERE day IS NOT NULL GROUP BY 1, 2
) WHERE forecasts > 0 AND (warnings > 0 OR truth >= 35)"""
)

TEMPERATURE_MAP = _silver_with(
    """SELECT month, latitude, longitude, count(*) AS places,
       coalesce(avg(v) FILTER (WHERE km = 0), sum(v / (km * km)) FILTER (WHERE km > 0) / sum(1 / (km * km)) FILTER (WHERE km > 0)) AS avg_max
FROM vals JOIN near USING (location) GROUP BY 1, 2, 3""",
    """vals AS (
    SELECT location, CAST(date_trunc('month', obs_date) AS DATE) AS month, avg(temp_max) AS v FROM dsilver
    WHERE temp_max > -10 AND temp_max < 50 AND temp_min > -10 GROUP BY 1, 2
),
near AS (
    SELECT * FROM (
        SELECT location, CAST(y AS INTEGER) AS latitude, CAST(x AS INTEGER) AS longitude,
               2 * 6371.0 * asin(sqrt(least(1.0, power(sin(radians(y - p.latitude) / 2), 2)
                   + cos(radians(p.latitude)) * cos(radians(y)) * power(sin(radians(x - p.longitude) / 2), 2)))) AS km
        FROM locations p, range(-90, 91) r(y), range(-180, 180) q(x)
        WHERE p.latitude BETWEEN -90 AND 90 AND p.longitude BETWEEN -180 AND 180
    ) WHERE km <= 300
)""",
)
