"""Reference SQL (DuckDB dialect) of the queries in ``fleet``, named as in ``catalog_sql``."""

from __future__ import annotations

from tidewater.plans.catalog_sql import _POSITIONS, RUN_COMPARISON_SCALES_SQL


def _km(a: str, b: str) -> str:
    """Great-circle distance between the positions (lon, lat) of two prefixes."""
    return (
        f"2 * 6371 * asin(least(1, sqrt(pow(sin(radians({b}lat - {a}lat) / 2), 2) + cos(radians({a}lat))"
        f" * cos(radians({b}lat)) * pow(sin(radians({b}lon - {a}lon) / 2), 2))))"
    )


_STEPS = _POSITIONS + """,
steps AS (
  SELECT vessel_id, timestamp, lon, lat, speed, lag(timestamp) OVER track AS from_timestamp,
    lag(lon) OVER track AS from_lon, lag(lat) OVER track AS from_lat
  FROM clean WINDOW track AS (PARTITION BY vessel_id ORDER BY timestamp, lon, lat)
)"""

VESSEL_TRIPS_JOB_SQL = _STEPS + f""",
marked AS (
  SELECT *, coalesce(timestamp - from_timestamp > 21600000, true) AS starts FROM steps
),
numbered AS (
  SELECT *, sum(CAST(starts AS INT)) OVER
    (PARTITION BY vessel_id ORDER BY timestamp, lon, lat ROWS UNBOUNDED PRECEDING) AS trip
  FROM marked
)
SELECT vessel_id, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS reports,
  sum(CASE WHEN starts THEN 0 ELSE {_km('from_', '')} END) AS distance_km, max(speed) AS speed_max
FROM numbered GROUP BY vessel_id, trip"""

IMPLAUSIBLE_MOVES_JOB_SQL = _STEPS + f""",
moves AS (
  SELECT vessel_id, from_timestamp AS from_ts, from_lon, from_lat, timestamp AS to_ts, lon AS to_lon, lat AS to_lat,
    {_km('from_', '')} AS distance_km
  FROM steps WHERE lon <> from_lon OR lat <> from_lat
),
timed AS (
  SELECT *, CASE WHEN to_ts > from_ts THEN distance_km / 1.852 / ((to_ts - from_ts) / 3600000) END AS speed_knots
  FROM moves
)
SELECT * FROM timed WHERE speed_knots IS NULL OR speed_knots > 15"""

VESSEL_ENCOUNTERS_JOB_SQL = _POSITIONS + f""",
contacts AS (
  SELECT a.vessel_id AS vessel_a, b.vessel_id AS vessel_b, 1000 * {_km('a.', 'b.')} AS metres,
    least(a.timestamp, b.timestamp) AS first
  FROM clean a JOIN clean b
    ON b.timestamp BETWEEN a.timestamp - 600000 AND a.timestamp + 600000 AND a.vessel_id < b.vessel_id
)
SELECT vessel_a, vessel_b, count(*) AS contacts, min(metres) AS closest_m, min(first) AS first_ts
FROM contacts WHERE metres <= 1852 GROUP BY vessel_a, vessel_b"""

TRAFFIC_DENSITY_GRID_SQL = _POSITIONS + """
SELECT year, month, CAST(floor(lon * 64) AS BIGINT) AS cell_x, CAST(floor(lat * 64) AS BIGINT) AS cell_y,
  count(*) AS reports, count(DISTINCT vessel_id) AS vessels, count(*) FILTER (WHERE speed <= 1) AS slow_reports
FROM clean GROUP BY ALL"""

STATS_TIME_WINDOW_BY_VESSEL_SQL = _POSITIONS + """
SELECT vessel_id, count(*) AS records, min(speed) AS speed_min, max(speed) AS speed_max, avg(speed) AS speed_avg,
  stddev_pop(speed) AS speed_stddev
FROM clean WHERE timestamp BETWEEN 1530403200000 AND 1530489599000 GROUP BY vessel_id"""

ANALYSE_ANY_DATASET_JOB_SQL = """
SELECT source_file, count(*) AS records,
  min(speed) AS speed_min, max(speed) AS speed_max, avg(speed) AS speed_avg, stddev_pop(speed) AS speed_stddev,
  min(heading) AS heading_min, max(heading) AS heading_max, avg(heading) AS heading_avg,
  stddev_pop(heading) AS heading_stddev
FROM position_reports GROUP BY source_file"""

RUN_REPORT_SCALES_BY_MODE_SQL = f"SELECT * FROM ({RUN_COMPARISON_SCALES_SQL}) WHERE mode = 'cluster'"
