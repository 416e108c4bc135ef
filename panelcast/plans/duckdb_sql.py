"""DuckDB SQL stating what each job returns, over the input tables
registered as views under their own names.

Each constant states what one job returns, independently of how the Spark
job computes it; the tests run both and compare.  Shared steps (typing the
feed, merging deliveries, the cleaning policies) are common table
expressions composed into each query.
"""

from __future__ import annotations

_LINES = r"""
lines AS (
  SELECT file_id, line_no, received_at,
         adm2_pcode AS district_code, adm2_en AS district_name,
         CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(rfh), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(trim(rfh) AS DOUBLE))
              THEN TRY_CAST(trim(rfh) AS DOUBLE) END AS rfh,
         CASE WHEN regexp_full_match(trim(n_pixels), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(n_pixels) AS BIGINT) END AS n_pixels,
         version, station_id, trim(date) AS raw_date
  FROM observations
  WHERE date IS NULL OR NOT starts_with(date, '#')
)"""

_DISTINCT_LINES = """
distinct_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, line_no) AS rn FROM lines)
  WHERE rn = 1
)"""

_CURRENT = """
current AS (
  SELECT district_code, raw_date, station_id, date, rfh, version, received_at, file_id
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY district_code, raw_date, station_id
      ORDER BY received_at DESC, file_id DESC, line_no DESC) AS rn
    FROM lines)
  WHERE rn = 1
)"""

_STRICT = """
strict AS (
  SELECT district_code, date, station_id, rfh FROM current
  WHERE date IS NOT NULL AND rfh IS NOT NULL
)"""

_ZERO = """
zero_filled AS (
  SELECT district_code, date, station_id, coalesce(rfh, 0.0) AS rfh FROM current
  WHERE date IS NOT NULL
)"""

_VALUE_ONLY = """
value_only AS (
  SELECT district_code, raw_date, date, station_id, coalesce(rfh, 0.0) AS rfh FROM current
)"""

_SEASON = """CASE WHEN month({d}) IN (12, 1, 2) THEN 'Winter'
     WHEN month({d}) IN (3, 4, 5) THEN 'Summer'
     WHEN month({d}) IN (6, 7, 8, 9) THEN 'Monsoon'
     ELSE 'Post-Monsoon' END"""

_CLIMATOLOGY = """
climatology AS (
  SELECT district_code, CAST(month(date) AS INTEGER) AS month, avg(rfh) AS month_avg_rfh
  FROM strict WHERE district_code IS NOT NULL GROUP BY ALL
)"""

_WEIGHTS = """
weights AS (
  SELECT *, CASE WHEN max(month_avg_rfh) OVER (PARTITION BY district_code) = 0 THEN 1.0
                 ELSE month_avg_rfh / max(month_avg_rfh) OVER (PARTITION BY district_code)
            END AS month_weight
  FROM climatology
)"""

_ORDERED = """
ordered AS (
  SELECT *, row_number() OVER (
      PARTITION BY district_code ORDER BY date, rfh, station_id NULLS FIRST) AS position
  FROM strict WHERE district_code IS NOT NULL
)"""

_LATEST = """
latest AS (
  SELECT district_code, CAST(rn AS INTEGER) AS recency, date, rfh FROM (
    SELECT *, row_number() OVER (
        PARTITION BY district_code
        ORDER BY date DESC, rfh DESC, station_id DESC NULLS LAST) AS rn
    FROM strict WHERE district_code IS NOT NULL)
  WHERE rn <= 6
)"""

_STATE = """
state AS (
  SELECT l.district_code, l.last_values,
         list_transform(range(1, 13), lambda m: coalesce(map_extract_value(c.avg_map, m), 0.0)) AS month_avg,
         list_transform(range(1, 13), lambda m: coalesce(map_extract_value(c.weight_map, m), 1.0)) AS month_weight
  FROM (SELECT district_code, list(rfh ORDER BY recency DESC) AS last_values
        FROM latest GROUP BY district_code) l
  LEFT JOIN (SELECT district_code,
                    map_from_entries(list({'key': month, 'value': month_avg_rfh})) AS avg_map,
                    map_from_entries(list({'key': month, 'value': month_weight})) AS weight_map
             FROM weights GROUP BY district_code) c USING (district_code)
)"""

_INCLUSIVE = """
month_means AS (
  SELECT CAST(month(date) AS INTEGER) AS month, avg(rfh) AS month_avg_rfh FROM strict GROUP BY 1
),
inclusive_all AS (
  SELECT district_code, date, station_id, rfh, position,
         CAST(row_number() OVER (ORDER BY district_code, position) - 1 AS BIGINT) AS time_idx,
         lag(rfh, 1) OVER w AS rfh_lag1,
         lag(rfh, 2) OVER w AS rfh_lag2,
         CASE WHEN count(*) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
              THEN avg(rfh) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS rfh_roll3,
         CASE WHEN count(*) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6
              THEN avg(rfh) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS rfh_roll6
  FROM ordered
  WINDOW w AS (PARTITION BY district_code ORDER BY position)
),
inclusive AS (
  SELECT i.district_code, i.date, i.station_id,
         CAST(year(i.date) AS INTEGER) AS year, CAST(month(i.date) AS INTEGER) AS month,
         CAST(quarter(i.date) AS INTEGER) AS quarter,
         CAST(month(i.date) IN (6, 7, 8, 9) AS INTEGER) AS is_monsoon,
         rfh_lag1, rfh_lag2, rfh_roll3, rfh_roll6, i.rfh - rfh_lag1 AS rfh_diff,
         sin(2 * pi() * month(i.date) / 12) AS sin_month,
         cos(2 * pi() * month(i.date) / 12) AS cos_month,
         mm.month_avg_rfh, time_idx,
         0 AS season_monsoon,
         CAST(month(i.date) IN (10, 11) AS INTEGER) AS season_post_monsoon,
         CAST(month(i.date) IN (3, 4, 5) AS INTEGER) AS season_summer,
         i.rfh, i.position
  FROM inclusive_all i JOIN month_means mm ON mm.month = month(i.date)
  WHERE i.position > 5
)"""

_INCLUSIVE_COLS = """district_code, date, station_id, year, month, quarter, is_monsoon,
  rfh_lag1, rfh_lag2, rfh_roll3, rfh_roll6, rfh_diff, sin_month, cos_month, month_avg_rfh,
  time_idx, season_monsoon, season_post_monsoon, season_summer, rfh"""

_CAUSAL = """
causal AS (
  SELECT district_code, position, date,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(quarter(date) AS INTEGER) AS quarter,
         CAST(month(date) IN (6, 7, 8, 9) AS INTEGER) AS is_monsoon,
         lag1 AS rfh_lag1,
         CASE WHEN position >= 3 THEN lag2 ELSE 0.0 END AS rfh_lag2,
         CASE WHEN position >= 4 THEN r3 ELSE lag1 END AS rfh_roll3,
         CASE WHEN position >= 7 THEN r6 WHEN position >= 4 THEN r3 ELSE lag1 END AS rfh_roll6,
         CASE WHEN position >= 3 THEN lag1 - lag2 ELSE 0.0 END AS rfh_diff,
         sin(2 * pi() * month(date) / 12) AS sin_month,
         cos(2 * pi() * month(date) / 12) AS cos_month,
         coalesce(mprev, 0.0) AS month_avg_rfh,
         CAST(month(date) IN (6, 7, 8, 9) AS INTEGER) AS season_monsoon,
         CAST(month(date) IN (10, 11) AS INTEGER) AS season_post_monsoon,
         CAST(month(date) IN (3, 4, 5) AS INTEGER) AS season_summer,
         CAST(month(date) IN (12, 1, 2) AS INTEGER) AS season_winter,
         CAST((year(date) - 2025) * 12 + month(date) AS INTEGER) AS time_idx,
         rfh
  FROM (
    SELECT *,
           lag(rfh, 1) OVER w AS lag1, lag(rfh, 2) OVER w AS lag2,
           avg(rfh) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS r3,
           avg(rfh) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS r6,
           avg(rfh) OVER (PARTITION BY district_code, month(date) ORDER BY position
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mprev
    FROM ordered
    WINDOW w AS (PARTITION BY district_code ORDER BY position))
  WHERE position >= 2
)"""

_CAUSAL_COLS = """district_code, position, date, year, month, quarter, is_monsoon,
  rfh_lag1, rfh_lag2, rfh_roll3, rfh_roll6, rfh_diff, sin_month, cos_month, month_avg_rfh,
  season_monsoon, season_post_monsoon, season_summer, season_winter, time_idx, rfh"""

_PAIRS = """
pairs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, district_code, date) AS rn
    FROM predictions)
  WHERE rn = 1 AND actual IS NOT NULL AND predicted IS NOT NULL
)"""

_METRICS = """count(*) AS n,
  avg(abs(actual - predicted)) AS mae,
  sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse,
  CASE WHEN count(*) < 2 THEN NULL
       WHEN var_pop(actual) = 0 THEN CASE WHEN sum((actual - predicted) * (actual - predicted)) = 0
                                          THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum((actual - predicted) * (actual - predicted)) / (var_pop(actual) * count(*))
  END AS r2,
  CASE WHEN avg(actual) = 0 THEN 0.0
       ELSE 100 - 100 * avg(abs(actual - predicted)) / avg(actual) END AS accuracy"""

_SCORER_FEATURES = """
scorer_terms AS (
  SELECT model, intercept, noise_sd, var_amp,
         list_transform(range(1, len(features) + 1),
                        lambda i: {'f': replace(lower(features[i]), '-', '_'), 'w': weights[i]}) AS terms
  FROM scorers
)"""

# Value of a named forecast feature for a step, from a state list v.
_STEP_FEATURES = """
CASE t.f
  WHEN 'year' THEN year(d)
  WHEN 'month' THEN month(d)
  WHEN 'quarter' THEN quarter(d)
  WHEN 'is_monsoon' THEN CAST(month(d) IN (6, 7, 8, 9) AS INTEGER)
  WHEN 'rfh_lag1' THEN v[len(v)]
  WHEN 'rfh_lag2' THEN CASE WHEN len(v) > 1 THEN v[len(v) - 1] ELSE 0.0 END
  WHEN 'rfh_roll3' THEN CASE WHEN len(v) >= 3 THEN (v[len(v) - 2] + v[len(v) - 1] + v[len(v)]) / 3
                             ELSE v[len(v)] END
  WHEN 'rfh_roll6' THEN CASE WHEN len(v) >= 6 THEN list_sum(v) / 6
                             WHEN len(v) >= 3 THEN (v[len(v) - 2] + v[len(v) - 1] + v[len(v)]) / 3
                             ELSE v[len(v)] END
  WHEN 'rfh_diff' THEN CASE WHEN len(v) > 1 THEN v[len(v)] - v[len(v) - 1] ELSE 0.0 END
  WHEN 'sin_month' THEN sin(2 * pi() * month(d) / 12)
  WHEN 'cos_month' THEN cos(2 * pi() * month(d) / 12)
  WHEN 'month_avg_rfh' THEN month_avg[month(d)]
  WHEN 'season_monsoon' THEN CAST(month(d) IN (6, 7, 8, 9) AS INTEGER)
  WHEN 'season_post_monsoon' THEN CAST(month(d) IN (10, 11) AS INTEGER)
  WHEN 'season_summer' THEN CAST(month(d) IN (3, 4, 5) AS INTEGER)
  WHEN 'season_winter' THEN CAST(month(d) IN (12, 1, 2) AS INTEGER)
  WHEN 'time_idx' THEN (year(d) - 2025) * 12 + month(d)
  ELSE 0.0 END"""


def _recursion(jobs_cte: str, keys: str) -> str:
    """A recursive CTE running one forecast per row of ``jobs_cte``.

    ``jobs_cte`` has the keys, start (DATE), months, last_values, month_avg,
    month_weight, intercept and terms.
    """
    return f"""
steps AS (
  SELECT {keys}, 0 AS step, start, months, month_avg, month_weight, intercept, terms,
         last_values AS v, CAST(NULL AS DOUBLE) AS yhat
  FROM {jobs_cte} WHERE months > 0
  UNION ALL
  SELECT {keys}, step + 1, start, months, month_avg, month_weight, intercept, terms,
         CASE WHEN len(list_append(v, y)) > 6 THEN list_append(v, y)[-6:]
              ELSE list_append(v, y) END,
         y
  FROM (
    SELECT *, 0.3 * p + 0.7 * month_avg[month(d)] * sign(month_weight[month(d)])
                  * pow(abs(month_weight[month(d)]), 1.5) AS y
    FROM (
      SELECT *, intercept + list_sum(list_transform(terms, lambda t: t.w * ({_STEP_FEATURES}))) AS p
      FROM (SELECT *, CAST(start + to_months(step) AS DATE) AS d FROM steps WHERE step < months)))
)"""


def _with(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",".join(ctes)


_BASE = [_LINES, _CURRENT]

INGEST_OBSERVATIONS = _with(_LINES, _DISTINCT_LINES) + """
SELECT file_id, line_no, received_at, district_code, district_name, date, rfh, n_pixels,
       version, station_id, date IS NOT NULL AS date_ok, rfh IS NOT NULL AS rfh_ok
FROM distinct_lines"""

CURRENT_READINGS = _with(*_BASE) + """
SELECT district_code, raw_date, station_id, date, rfh, version, received_at, file_id FROM current"""

QUARANTINE_REPORT = _with(_LINES, _DISTINCT_LINES) + """
SELECT file_id, min(received_at) AS received_at, count(*) AS data_lines,
       count(*) FILTER (WHERE date IS NULL) AS bad_date,
       count(*) FILTER (WHERE rfh IS NULL) AS bad_value,
       count(*) FILTER (WHERE district_code IS NULL) AS null_code,
       count(*) FILTER (WHERE district_code IS NOT NULL AND district_code NOT IN
                        (SELECT district_code FROM districts)) AS unknown_code
FROM distinct_lines GROUP BY file_id"""

CLEAN_STRICT = _with(*_BASE, _STRICT) + "SELECT * FROM strict"
CLEAN_ZERO_FILL = _with(*_BASE, _ZERO) + "SELECT * FROM zero_filled"
CLEAN_VALUE_ONLY = _with(*_BASE, _VALUE_ONLY) + "SELECT * FROM value_only"

INVALID_VALUE_REPORT = _with(*_BASE) + """,
bad AS (SELECT * FROM current WHERE rfh IS NULL)
SELECT CAST(position AS INTEGER) AS position, district_code, raw_date, station_id,
       (SELECT count(*) FROM bad) AS bad_count
FROM (SELECT *, row_number() OVER (ORDER BY district_code NULLS FIRST, raw_date NULLS FIRST,
                                   station_id NULLS FIRST) AS position FROM bad)
WHERE position <= 5"""

ATTACH_DISTRICT_NAMES = _with(*_BASE, _STRICT) + """
SELECT s.district_code, s.date, s.station_id, s.rfh, d.district_name
FROM strict s LEFT JOIN districts d ON s.district_code = d.district_code"""

UNMATCHED_CODES = _with(*_BASE) + """,
per_code AS (SELECT district_code, count(*) AS readings FROM current
             WHERE district_code IS NOT NULL GROUP BY 1)
SELECT district_code, 'no_boundary' AS side, readings FROM per_code
WHERE district_code NOT IN (SELECT district_code FROM districts)
UNION ALL
SELECT district_code, 'no_readings', CAST(0 AS BIGINT) FROM districts
WHERE district_code NOT IN (SELECT district_code FROM per_code)"""

DISTRICT_TOTALS = _with(*_BASE, _ZERO) + """
SELECT district_code, sum(rfh) AS total_rfh, count(*) AS readings
FROM zero_filled WHERE district_code IS NOT NULL GROUP BY 1"""

DISTRICT_MEANS = _with(*_BASE, _VALUE_ONLY) + """
SELECT district_code, avg(rfh) AS mean_rfh FROM value_only
WHERE district_code IS NOT NULL GROUP BY 1"""

SEASONAL_MEANS = _with(*_BASE, _ZERO) + f"""
SELECT CAST(year(date) AS INTEGER) AS year, {_SEASON.format(d='date')} AS season,
       avg(rfh) AS mean_rfh
FROM zero_filled GROUP BY ALL"""

YEARLY_TOTALS = _with(*_BASE, _ZERO) + """
SELECT CAST(year(date) AS INTEGER) AS year, sum(rfh) AS total_rfh FROM zero_filled GROUP BY 1"""

YEAR_RANGE = _with(*_BASE, _ZERO) + """
SELECT CAST(min(year(date)) AS INTEGER) AS first_year, CAST(max(year(date)) AS INTEGER) AS last_year
FROM zero_filled"""

DISTRICT_COUNTS = _with(*_BASE, _STRICT) + """
SELECT district_code, readings,
       CAST(row_number() OVER (ORDER BY readings DESC, district_code) AS INTEGER) AS rank
FROM (SELECT district_code, count(*) AS readings FROM strict
      WHERE district_code IS NOT NULL GROUP BY 1)"""

DISTRICT_CLIMATOLOGY = _with(*_BASE, _STRICT, _CLIMATOLOGY) + "SELECT * FROM climatology"

MONTH_WEIGHTS = _with(*_BASE, _STRICT, _CLIMATOLOGY, _WEIGHTS) + "SELECT * FROM weights"

MONTHLY_SERIES = _with(*_BASE, _STRICT) + """
SELECT CAST(date_trunc('month', date) AS DATE) AS ds, avg(rfh) AS y FROM strict GROUP BY 1"""

DISTRICT_COVERAGE = _with(*_BASE, _STRICT) + """,
per AS (
  SELECT district_code, min(date) AS first_date, max(date) AS last_date, count(*) AS readings,
         count(DISTINCT date) AS dates,
         count(DISTINCT date) FILTER (WHERE day(date) IN (1, 11, 21)) AS start_dates
  FROM strict WHERE district_code IS NOT NULL GROUP BY 1
)
SELECT district_code, first_date, last_date, readings, dates,
       CAST((SELECT count(*) FROM generate_series(first_date, last_date, INTERVAL 1 DAY) g(x)
             WHERE day(g.x) IN (1, 11, 21)) - start_dates AS BIGINT) AS missing_dekads
FROM per"""

DISTRICT_NAME_LIST = _with(*_BASE, _STRICT) + """
SELECT CAST(row_number() OVER (ORDER BY district_name) AS INTEGER) AS position, district_name
FROM (SELECT DISTINCT d.district_name FROM strict s
      JOIN districts d ON s.district_code = d.district_code
      WHERE d.district_name IS NOT NULL)"""

DISTRICT_ONE_HOT = _with(*_BASE, _STRICT) + """
SELECT district_code,
       CAST(row_number() OVER (ORDER BY district_code) - 1 AS INTEGER) AS district_index,
       CAST(count(*) OVER () AS INTEGER) AS n_districts
FROM (SELECT DISTINCT district_code FROM strict WHERE district_code IS NOT NULL)"""

_RINGS = """
rings AS (
  SELECT district_code, p, r, ring, len(ring) AS n,
         CASE WHEN len(ring) >= 3 THEN list_sum(list_transform(range(1, len(ring) + 1), lambda i:
             ring[i][1] * ring[(i % len(ring)) + 1][2] - ring[(i % len(ring)) + 1][1] * ring[i][2]))
             ELSE 0.0 END AS a2,
         CASE WHEN len(ring) >= 3 THEN list_sum(list_transform(range(1, len(ring) + 1), lambda i:
             (ring[i][1] + ring[(i % len(ring)) + 1][1]) *
             (ring[i][1] * ring[(i % len(ring)) + 1][2] - ring[(i % len(ring)) + 1][1] * ring[i][2])))
             ELSE 0.0 END AS sx,
         CASE WHEN len(ring) >= 3 THEN list_sum(list_transform(range(1, len(ring) + 1), lambda i:
             (ring[i][2] + ring[(i % len(ring)) + 1][2]) *
             (ring[i][1] * ring[(i % len(ring)) + 1][2] - ring[(i % len(ring)) + 1][1] * ring[i][2])))
             ELSE 0.0 END AS sy
  FROM (SELECT district_code, p, r, geometry[p][r] AS ring
        FROM (SELECT district_code, geometry, unnest(range(1, len(geometry) + 1)) AS p FROM districts),
             LATERAL (SELECT unnest(range(1, len(geometry[p]) + 1)) AS r))
),
shapes AS (
  SELECT district_code,
         sum(CASE WHEN r = 1 THEN 1 ELSE -1 END * abs(a2) / 2) AS area,
         sum(CASE WHEN r = 1 THEN 1 ELSE -1 END * sign(a2) * sx / 6) AS mx,
         sum(CASE WHEN r = 1 THEN 1 ELSE -1 END * sign(a2) * sy / 6) AS my
  FROM rings GROUP BY 1
)"""

POLYGON_CENTROIDS = _with(_RINGS) + """
SELECT d.district_code, coalesce(s.area, 0.0) AS area_deg2,
       CASE WHEN s.area <> 0 THEN s.mx / s.area END AS lon,
       CASE WHEN s.area <> 0 THEN s.my / s.area END AS lat
FROM districts d LEFT JOIN shapes s USING (district_code)"""

LOAD_BOUNDARIES = _with(_RINGS) + """,
ring_stats AS (
  SELECT district_code, count(*) AS n_rings, sum(n) AS n_vertices,
         bool_and(n >= 4 AND ring[1] = ring[n]) AS closed
  FROM rings GROUP BY 1
)
SELECT d.district_code, d.district_name, CAST(len(d.geometry) AS INTEGER) AS n_polygons,
       CAST(coalesce(rs.n_rings, 0) AS INTEGER) AS n_rings,
       CAST(coalesce(rs.n_vertices, 0) AS BIGINT) AS n_vertices,
       coalesce(s.area, 0.0) AS area_deg2,
       coalesce(rs.closed, true) AND coalesce(s.area, 0.0) > 0 AS is_valid,
       strftime(d.valid_on, '%Y-%m-%d') AS valid_on
FROM districts d LEFT JOIN shapes s USING (district_code) LEFT JOIN ring_stats rs USING (district_code)"""

DISTRICT_MAP = _with(*_BASE, _ZERO) + """
SELECT d.district_code, d.district_name, coalesce(t.total, 0.0) AS total_rfh
FROM districts d LEFT JOIN (
  SELECT district_code, sum(rfh) AS total FROM zero_filled
  WHERE year(date) = 2020 AND district_code IS NOT NULL GROUP BY 1) t USING (district_code)"""

ALL_DISTRICT_MAPS = _with(*_BASE, _ZERO) + f""",
keyed AS (SELECT district_code, CAST(year(date) AS INTEGER) AS year,
                 {_SEASON.format(d='date')} AS season, rfh FROM zero_filled),
totals AS (
  SELECT district_code, year, season, sum(rfh) AS total FROM keyed GROUP BY ALL
  UNION ALL
  SELECT district_code, year, 'All', sum(rfh) FROM keyed GROUP BY ALL
),
grid AS (
  SELECT d.district_code, CAST(y.year AS INTEGER) AS year, s.season
  FROM districts d,
       (SELECT unnest(range((SELECT min(year) FROM keyed), (SELECT max(year) FROM keyed) + 1)) AS year) y,
       (SELECT unnest(['All', 'Winter', 'Summer', 'Monsoon', 'Post-Monsoon']) AS season) s
)
SELECT g.district_code, g.year, g.season, coalesce(t.total, 0.0) AS total_rfh
FROM grid g LEFT JOIN totals t USING (district_code, year, season)"""

_BOUNDARY_MEANS = """
boundary_means AS (
  SELECT d.district_code, d.district_name, coalesce(m.mean_rfh, 0.0) AS mean_rfh
  FROM districts d LEFT JOIN (
    SELECT district_code, avg(rfh) AS mean_rfh FROM value_only
    WHERE district_code IS NOT NULL GROUP BY 1) m USING (district_code)
)"""

WETTEST_DISTRICT = _with(*_BASE, _VALUE_ONLY, _BOUNDARY_MEANS, _RINGS) + """
SELECT b.district_code, b.district_name, b.mean_rfh,
       CASE WHEN s.area <> 0 THEN s.mx / s.area END AS lon,
       CASE WHEN s.area <> 0 THEN s.my / s.area END AS lat
FROM boundary_means b LEFT JOIN shapes s USING (district_code)
ORDER BY b.mean_rfh DESC, b.district_code LIMIT 1"""

MODEL_METRICS = _with(_PAIRS) + f"SELECT model, {_METRICS} FROM pairs GROUP BY model"

MODEL_METRICS_BY_DISTRICT = _with(_PAIRS) + f"""
SELECT model, district_code, {_METRICS} FROM pairs GROUP BY model, district_code"""

METRICS_BY_SEASON = _with(_PAIRS) + f"""
SELECT model, {_SEASON.format(d='date')} AS season, {_METRICS} FROM pairs GROUP BY ALL"""

OLS_TRENDLINE = _with(_PAIRS) + """
SELECT model,
       CASE WHEN count(*) >= 2 AND var_pop(actual) > 0 THEN regr_slope(predicted, actual) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(actual) > 0 THEN regr_intercept(predicted, actual) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(actual) > 0 THEN regr_r2(predicted, actual) END AS fit_r2
FROM pairs GROUP BY model"""

ACTUAL_RANGE = _with(_PAIRS) + """
SELECT model, min(actual) AS min_actual, max(actual) AS max_actual FROM pairs GROUP BY model"""

RESIDUALS = _with(_PAIRS) + """
SELECT run_id, model, district_code, date, actual, predicted, actual - predicted AS residual,
       abs(actual - predicted) AS abs_residual FROM pairs"""

ACTUAL_VS_PREDICTED_LONG = _with(_PAIRS) + """,
indexed AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY model, district_code ORDER BY date, run_id) - 1
                 AS BIGINT) AS idx
  FROM pairs
)
SELECT model, district_code, idx, 'actual' AS series, actual AS value FROM indexed
UNION ALL
SELECT model, district_code, idx, 'predicted', predicted FROM indexed"""

MODEL_COMPARISON = _with(_PAIRS) + f""",
agg AS (
  SELECT model, {_METRICS},
         CASE WHEN count(*) >= 2 AND var_pop(actual) > 0 THEN regr_slope(predicted, actual) END AS slope,
         CASE WHEN count(*) >= 2 AND var_pop(actual) > 0 THEN regr_intercept(predicted, actual) END AS intercept,
         min(actual) AS min_actual, max(actual) AS max_actual
  FROM pairs WHERE model IN (SELECT model FROM scorers) GROUP BY model
)
SELECT *, CAST(row_number() OVER (ORDER BY rmse, model) AS INTEGER) AS rank FROM agg"""

INCLUSIVE_FEATURE_TABLE = _with(*_BASE, _STRICT, _ORDERED, _INCLUSIVE) + f"""
SELECT {_INCLUSIVE_COLS} FROM inclusive"""

BEST_COVERED_DISTRICT = _with(*_BASE, _STRICT, _ORDERED, _INCLUSIVE) + """
SELECT district_code, count(*) AS rows FROM inclusive GROUP BY 1 HAVING count(*) >= 100
ORDER BY rows DESC, district_code LIMIT 1"""

CHRONOLOGICAL_SPLIT = _with(*_BASE, _STRICT, _ORDERED, _INCLUSIVE) + """
SELECT district_code, time_idx, position,
       CASE WHEN n < 10 THEN true ELSE position > n - ceil(0.2 * n) END AS is_test
FROM (SELECT district_code, time_idx,
             row_number() OVER (PARTITION BY district_code ORDER BY time_idx) AS position,
             count(*) OVER (PARTITION BY district_code) AS n
      FROM inclusive)"""

HOLDOUT_FEATURES = _with(*_BASE, _STRICT, _ORDERED, _INCLUSIVE) + f""",
best AS (
  SELECT district_code, count(*) AS n FROM inclusive GROUP BY 1 HAVING count(*) >= 100
  ORDER BY n DESC, district_code LIMIT 1
)
SELECT {_INCLUSIVE_COLS} FROM (
  SELECT i.*, b.n, row_number() OVER (ORDER BY i.time_idx) AS k
  FROM inclusive i JOIN best b USING (district_code))
WHERE n < 10 OR k > n - ceil(0.2 * n)"""

CAUSAL_FEATURE_TABLE = _with(*_BASE, _STRICT, _ORDERED, _CAUSAL) + f"""
SELECT {_CAUSAL_COLS} FROM causal"""

LATEST_OBSERVATIONS = _with(*_BASE, _STRICT, _LATEST) + "SELECT * FROM latest"

FORECAST_STATE = _with(*_BASE, _STRICT, _CLIMATOLOGY, _WEIGHTS, _LATEST, _STATE) + """
SELECT * FROM state"""

HORIZON_CLIMATOLOGY = _with(*_BASE, _STRICT, _CLIMATOLOGY, _WEIGHTS, _LATEST, _STATE) + """
SELECT district_code, CAST(d AS DATE) AS date, month_avg[month(d)] AS month_avg_rfh,
       month_weight[month(d)] AS month_weight
FROM state, (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2035-12-01', INTERVAL 1 MONTH)) AS d)"""

ALIGN_MODEL_FEATURES = """
SELECT model, CAST(i AS INTEGER) AS position, features[i] AS feature, weights[i] AS weight,
       replace(lower(features[i]), '-', '_') IN (
         'district_code', 'date', 'station_id', 'year', 'month', 'quarter', 'is_monsoon',
         'rfh_lag1', 'rfh_lag2', 'rfh_roll3', 'rfh_roll6', 'rfh_diff', 'sin_month',
         'cos_month', 'month_avg_rfh', 'time_idx', 'season_monsoon', 'season_post_monsoon',
         'season_summer', 'rfh', 'season_winter') AS present
FROM (SELECT *, unnest(range(1, len(features) + 1)) AS i FROM scorers)"""

RECURSIVE_FORECAST = _with(*_BASE, _STRICT, _CLIMATOLOGY, _WEIGHTS, _LATEST, _STATE,
                           _SCORER_FEATURES) + """,
jobs AS (
  SELECT s.district_code, t.model, DATE '2025-01-01' AS start, 132 AS months, s.last_values,
         s.month_avg, s.month_weight, t.intercept, t.terms
  FROM state s, scorer_terms t
),""" + _recursion("jobs", "district_code, model") + """
SELECT district_code, model, CAST(step AS INTEGER) AS step,
       CAST(start + to_months(step - 1) AS DATE) AS date, yhat
FROM steps WHERE step > 0"""

_RESOLVED = """
reqs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM forecast_requests)
  WHERE rn = 1
),
matched AS (
  SELECT r.*, d.district_code, (SELECT list(model) FROM scorers) AS scorer_names FROM reqs r
  LEFT JOIN districts d ON lower(trim(d.district_name)) = lower(trim(r.district_name))
),
resolved AS (
  SELECT request_id, district_code,
         list_filter(list_distinct_ordered, lambda m: list_contains(scorer_names, m)) AS known_models,
         list_filter(list_distinct_ordered, lambda m: NOT coalesce(list_contains(scorer_names, m), false))
           AS unknown_models,
         start, "end",
         CAST(CASE WHEN "end" IS NULL THEN 0
                   ELSE greatest(0, (year("end") - year(start)) * 12 + month("end") - month(start) + 1)
              END AS INTEGER) AS months,
         noise_key
  FROM (
    SELECT *,
           list_filter(coalesce(models, []::VARCHAR[]),
                       lambda m, i: list_position(models, m) = i) AS list_distinct_ordered,
           coalesce(CAST(try_strptime(trim(start_month) || '-01', '%Y-%m-%d') AS DATE),
                    CASE WHEN start_month IS NULL THEN DATE '2025-01-01' END) AS start,
           CAST(try_strptime(trim(end_month) || '-01', '%Y-%m-%d') AS DATE) AS "end"
    FROM matched)
),
statused AS (
  SELECT r.*, CASE WHEN r.district_code IS NULL THEN 'no_district'
                   WHEN r.district_code NOT IN (SELECT district_code FROM state) THEN 'no_history'
                   WHEN len(known_models) = 0 THEN 'no_models'
                   WHEN months <= 0 THEN 'empty_horizon'
                   ELSE 'ok' END AS status
  FROM resolved r
)"""

_STATE_CHAIN = [*_BASE, _STRICT, _CLIMATOLOGY, _WEIGHTS, _LATEST, _STATE]

RESOLVE_FORECAST_REQUESTS = _with(*_STATE_CHAIN, _RESOLVED) + """
SELECT request_id, district_code, known_models, unknown_models, start, "end", months, status
FROM statused"""

MULTI_MODEL_FORECAST = _with(*_STATE_CHAIN, _RESOLVED, _SCORER_FEATURES) + """,
jobs AS (
  SELECT r.request_id, r.district_code, m.model, r.start, r.months, s.last_values,
         s.month_avg, s.month_weight, t.intercept, t.terms
  FROM statused r, LATERAL (SELECT unnest(r.known_models) AS model) m
  JOIN scorer_terms t ON t.model = m.model
  JOIN state s ON s.district_code = r.district_code
  WHERE r.status = 'ok'
),""" + _recursion("jobs", "request_id, district_code, model") + """
SELECT request_id, district_code, model, CAST(step AS INTEGER) AS step,
       CAST(start + to_months(step - 1) AS DATE) AS date, yhat
FROM steps WHERE step > 0"""

FORECAST_WIDE = MULTI_MODEL_FORECAST.replace(
    "SELECT request_id, district_code, model, CAST(step AS INTEGER) AS step,\n"
    "       CAST(start + to_months(step - 1) AS DATE) AS date, yhat\nFROM steps WHERE step > 0",
    """SELECT request_id, district_code, CAST(start + to_months(step - 1) AS DATE) AS date,
       max(yhat) FILTER (WHERE model = 'gbt_fast') AS gbt_fast,
       max(yhat) FILTER (WHERE model = 'forest') AS forest,
       max(yhat) FILTER (WHERE model = 'gbt_deep') AS gbt_deep,
       max(yhat) FILTER (WHERE model = 'ridge_base') AS ridge_base
FROM steps WHERE step > 0 GROUP BY ALL""")

FORECAST_LONG = MULTI_MODEL_FORECAST.replace(
    "SELECT request_id, district_code, model, CAST(step AS INTEGER) AS step,\n"
    "       CAST(start + to_months(step - 1) AS DATE) AS date, yhat\nFROM steps WHERE step > 0",
    """SELECT request_id, district_code, CAST(start + to_months(step - 1) AS DATE) AS date,
       model, yhat
FROM steps WHERE step > 0""")

SCORE_EXPORTED_SCORERS = _with(*_BASE, _STRICT, _ORDERED, _CAUSAL, _SCORER_FEATURES) + """,
test AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY district_code ORDER BY position) AS k,
                       count(*) OVER (PARTITION BY district_code) AS n FROM causal)
  WHERE n < 10 OR k > n - ceil(0.2 * n)
)
SELECT t.model, c.district_code, c.position, c.date, c.rfh AS actual,
       t.intercept + list_sum(list_transform(t.terms, lambda x: x.w * (CASE x.f
         WHEN 'year' THEN c.year WHEN 'month' THEN c.month WHEN 'quarter' THEN c.quarter
         WHEN 'is_monsoon' THEN c.is_monsoon WHEN 'rfh_lag1' THEN c.rfh_lag1
         WHEN 'rfh_lag2' THEN c.rfh_lag2 WHEN 'rfh_roll3' THEN c.rfh_roll3
         WHEN 'rfh_roll6' THEN c.rfh_roll6 WHEN 'rfh_diff' THEN c.rfh_diff
         WHEN 'sin_month' THEN c.sin_month WHEN 'cos_month' THEN c.cos_month
         WHEN 'month_avg_rfh' THEN c.month_avg_rfh WHEN 'season_monsoon' THEN c.season_monsoon
         WHEN 'season_post_monsoon' THEN c.season_post_monsoon
         WHEN 'season_summer' THEN c.season_summer WHEN 'season_winter' THEN c.season_winter
         WHEN 'time_idx' THEN c.time_idx ELSE 0.0 END))) AS predicted
FROM test c, scorer_terms t"""

def _holdout_metrics() -> str:
    inner = SCORE_EXPORTED_SCORERS
    head, select = inner.rsplit("\nSELECT t.model,", 1)
    return (head + ",\nscored AS (SELECT t.model," + select + ")\n"
            + f"SELECT model, {_METRICS} FROM scored GROUP BY model")


HOLDOUT_MODEL_METRICS = _holdout_metrics()

DISTRICT_ARIMA = _with(*_BASE, _STRICT) + """,
series AS (
  SELECT district_code, CAST(date_trunc('month', date) AS DATE) AS m, avg(rfh) AS y
  FROM strict WHERE district_code IS NOT NULL GROUP BY 1, 2
),
diffs AS (
  SELECT *, y - lag(y) OVER w AS d FROM series WINDOW w AS (PARTITION BY district_code ORDER BY m)
),
pairs AS (
  SELECT *, lag(d) OVER (PARTITION BY district_code ORDER BY m) AS d_prev FROM diffs
),
fit AS (
  SELECT district_code, count(*) AS n_values,
         sum(d * d_prev) FILTER (WHERE d IS NOT NULL AND d_prev IS NOT NULL) AS num,
         sum(d_prev * d_prev) FILTER (WHERE d IS NOT NULL AND d_prev IS NOT NULL) AS den,
         arg_max(y, m) AS y_last, arg_max(d, m) AS d_last, max(m) AS m_last
  FROM pairs GROUP BY 1
),
model AS (SELECT *, num / den AS phi FROM fit WHERE n_values >= 3 AND den <> 0),
steps AS (
  SELECT district_code, 0 AS h, phi, m_last, y_last AS y, d_last AS d FROM model
  UNION ALL
  SELECT district_code, h + 1, phi, m_last, y + phi * d, phi * d FROM steps WHERE h < 12
)
SELECT district_code, CAST(h AS INTEGER) AS h, CAST(m_last + to_months(h) AS DATE) AS date, phi,
       y AS yhat
FROM steps WHERE h > 0"""

LOAD_FEATURE_TABLE = HOLDOUT_FEATURES.replace(
    f"SELECT {_INCLUSIVE_COLS} FROM (", f"SELECT {_INCLUSIVE_COLS}, 0 AS season_winter FROM (")

DEFAULT_DISTRICT = DISTRICT_NAME_LIST.replace(
    "SELECT CAST(row_number() OVER (ORDER BY district_name) AS INTEGER) AS position, district_name",
    "SELECT district_name FROM (SELECT CAST(row_number() OVER (ORDER BY district_name) AS INTEGER)"
    " AS position, district_name") + """)
ORDER BY district_name = 'Dhaka' DESC, position LIMIT 1"""
