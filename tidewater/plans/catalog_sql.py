"""Reference SQL (DuckDB dialect) stating what the catalog's queries return.

Each constant is the SQL of the catalog function of the same name (upper
case, ``_SQL`` suffix) over the raw tables registered as views under their
table names.  The tests run both and compare; the SQL is written from the
query's definition, independently of the Spark code, and is not used by it.
Queries whose result is open (any n rows) or that need CSV parsing have none.
"""

from __future__ import annotations

# Kept rows: files whose path has no match of "sample".
_KEPT = """
kept AS (
  SELECT timestamp, vessel_id, lon, lat, heading, speed, course, source_file AS _source_file
  FROM position_reports
  WHERE NOT regexp_matches(source_file, 'sample')
)"""

# Flags over the kept rows; the copy kept in a duplicate group is the one of
# the smallest source file.
_FLAGS = """
flags AS (
  SELECT timestamp, vessel_id, lon, lat, heading, speed, course, _source_file,
    row_number() OVER (PARTITION BY timestamp, vessel_id, lon, lat, heading, speed, course
                       ORDER BY _source_file) > 1 AS duplicate_row,
    (timestamp IS NULL OR vessel_id IS NULL OR trim(vessel_id, ' ') = '' OR lon IS NULL OR lat IS NULL)
      AS missing_required,
    (coalesce(NOT (lon BETWEEN -180 AND 180), false) OR coalesce(NOT (lat BETWEEN -90 AND 90), false))
      AS invalid_geo,
    coalesce(speed < 0, false) AS invalid_speed,
    coalesce(NOT (heading BETWEEN 0 AND 360), false) AS invalid_heading,
    coalesce(NOT (course BETWEEN 0 AND 360), false) AS invalid_course
  FROM kept
),
annotated AS (
  SELECT timestamp, vessel_id, lon, lat, heading, speed, course, _source_file,
    duplicate_row, missing_required, invalid_geo, invalid_speed, invalid_heading, invalid_course,
    list_filter([CASE WHEN missing_required THEN 'missing_required' END,
                 CASE WHEN invalid_geo THEN 'invalid_geo' END,
                 CASE WHEN duplicate_row THEN 'duplicate_row' END], lambda x: x IS NOT NULL)
      AS quarantine_reason_codes,
    (invalid_speed OR invalid_heading OR invalid_course) AS quality_has_soft_issues,
    CASE WHEN timestamp BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(timestamp) END AS event_ts
  FROM flags
)"""

_CALENDAR = """event_ts,
    CAST(year(event_ts) AS INTEGER) AS year, CAST(month(event_ts) AS INTEGER) AS month,
    CAST(day(event_ts) AS INTEGER) AS day, CAST(hour(event_ts) AS INTEGER) AS hour"""

_CLEAN = f"""
clean AS (
  SELECT timestamp, vessel_id, lon, lat,
    CASE WHEN NOT invalid_heading THEN heading END AS heading,
    CASE WHEN NOT invalid_speed THEN speed END AS speed,
    CASE WHEN NOT invalid_course THEN course END AS course,
    _source_file, duplicate_row, missing_required, invalid_geo, invalid_speed, invalid_heading,
    invalid_course, quarantine_reason_codes, quality_has_soft_issues, {_CALENDAR}
  FROM annotated
  WHERE len(quarantine_reason_codes) = 0
)"""

_QUARANTINE = f"""
quarantine AS (
  SELECT timestamp, vessel_id, lon, lat, heading, speed, course,
    _source_file, duplicate_row, missing_required, invalid_geo, invalid_speed, invalid_heading,
    invalid_course, quarantine_reason_codes, quality_has_soft_issues, {_CALENDAR},
    quarantine_reason_codes[1] AS quarantine_reason_primary
  FROM annotated
  WHERE len(quarantine_reason_codes) > 0
)"""

_POSITIONS = "WITH" + _KEPT + "," + _FLAGS + "," + _CLEAN + "," + _QUARANTINE + "\n"

# The busiest vessel: most rows of position_reports, ties broken by id.
_BUSIEST = """
busiest AS (
  SELECT vessel_id FROM position_reports WHERE vessel_id IS NOT NULL
  GROUP BY vessel_id ORDER BY count(*) DESC, vessel_id LIMIT 1
)"""


def _stats(metrics: list[str]) -> str:
    parts = ["count(*) AS records"]
    for m in metrics:
        parts += [
            f"min({m}) AS {m}_min",
            f"max({m}) AS {m}_max",
            f"avg({m}) AS {m}_avg",
            f"stddev_pop({m}) AS {m}_stddev",
        ]
    return ", ".join(parts)


_FLAG_COLUMNS = """timestamp, vessel_id, lon, lat, heading, speed, course, _source_file, duplicate_row,
  missing_required, invalid_geo, invalid_speed, invalid_heading, invalid_course,
  quarantine_reason_codes, quality_has_soft_issues"""

POSITION_QUALITY_FLAGS_SQL = _POSITIONS + f"SELECT {_FLAG_COLUMNS} FROM annotated"

CLEAN_POSITIONS_SQL = _POSITIONS + "SELECT * FROM clean"

QUARANTINE_POSITIONS_SQL = _POSITIONS + "SELECT * FROM quarantine"

QUALITY_SUMMARY_SQL = _POSITIONS + """
SELECT count(*) AS total_records,
  count_if(len(quarantine_reason_codes) = 0) AS clean_records,
  count_if(len(quarantine_reason_codes) > 0) AS quarantine_records,
  count_if(invalid_speed) AS invalid_speed_records,
  count_if(invalid_heading) AS invalid_heading_records,
  count_if(invalid_course) AS invalid_course_records,
  count_if(missing_required) AS missing_required_records,
  count_if(invalid_geo) AS invalid_geo_records,
  count_if(duplicate_row) AS duplicate_records
FROM annotated"""

QUARANTINE_REASON_COUNTS_SQL = _POSITIONS + """
SELECT reason, count(*) AS records
FROM (SELECT unnest(quarantine_reason_codes) AS reason FROM quarantine)
GROUP BY reason ORDER BY records DESC, reason"""

# Doubles print as the shortest round-trip decimal with a digit after the point.
_DOUBLE_TEXT = "CASE WHEN isnan({c}) THEN 'NaN' ELSE CAST({c} AS VARCHAR) END"
RECORD_SIGNATURES_SQL = "WITH" + _KEPT + """
SELECT timestamp, vessel_id, lon, lat, heading, speed, course, _source_file,
  sha256(concat_ws('||', coalesce(CAST(timestamp AS VARCHAR), '<NULL>'), coalesce(vessel_id, '<NULL>'),
    {fields})) AS signature
FROM kept""".replace(
    "{fields}",
    ", ".join(
        f"coalesce({_DOUBLE_TEXT.format(c=c)}, '<NULL>')" for c in ["lon", "lat", "heading", "speed", "course"]
    ),
)

DUPLICATE_GROUPS_SQL = "WITH" + _KEPT + """
SELECT timestamp, vessel_id, lon, lat, heading, speed, course, count(*) AS copies
FROM kept GROUP BY ALL HAVING count(*) >= 2"""

DUPLICATE_GROUP_SIZE_SQL = "WITH" + _KEPT + """
SELECT timestamp, vessel_id, lon, lat, heading, speed, course, _source_file,
  count(*) OVER (PARTITION BY timestamp, vessel_id, lon, lat, heading, speed, course) AS copies
FROM kept"""

QUALITY_BY_SOURCE_FILE_SQL = _POSITIONS + """
SELECT _source_file, count(*) AS total_records,
  count_if(len(quarantine_reason_codes) = 0) AS clean_records,
  count_if(len(quarantine_reason_codes) > 0) AS quarantine_records,
  count_if(invalid_speed) AS invalid_speed_records,
  count_if(invalid_heading) AS invalid_heading_records,
  count_if(invalid_course) AS invalid_course_records,
  count_if(missing_required) AS missing_required_records,
  count_if(invalid_geo) AS invalid_geo_records,
  count_if(duplicate_row) AS duplicate_records
FROM annotated GROUP BY _source_file"""

CLEAN_SINK_ROUNDTRIP_SQL = _POSITIONS + """
SELECT * EXCLUDE (year, month), year, month FROM clean"""

QUARANTINE_SINK_ROUNDTRIP_SQL = _POSITIONS + """
SELECT * EXCLUDE (quarantine_reason_primary), quarantine_reason_primary FROM quarantine"""

PREPROCESS_JOB_SQL = _POSITIONS + """
SELECT count(*) AS total_records,
  count_if(len(quarantine_reason_codes) = 0) AS clean_records,
  count_if(len(quarantine_reason_codes) > 0) AS quarantine_records
FROM annotated"""

PREPROCESS_WITHOUT_EXCLUSION_SQL = PREPROCESS_JOB_SQL.replace(
    "WHERE NOT regexp_matches(source_file, 'sample')", ""
)

# ---------------------------------------------------------------- counts

COUNT_ALL_CLEAN_SQL = _POSITIONS + "SELECT count(*) AS records FROM clean"
COUNT_DECEMBER_2018_SQL = _POSITIONS + "SELECT count(*) AS records FROM clean WHERE year = 2018 AND month = 12"
COUNT_JULY_2018_SQL = _POSITIONS + "SELECT count(*) AS records FROM clean WHERE year = 2018 AND month = 7"
COUNT_JULY_FAST_SQL = _POSITIONS + """
SELECT count(*) AS records FROM clean WHERE year = 2018 AND month = 7 AND speed >= 20"""
COUNT_DECEMBER_SLOW_SQL = _POSITIONS + """
SELECT count(*) AS records FROM clean WHERE year = 2018 AND month = 12 AND speed <= 1"""
COUNT_JULY_SPEED_BAND_SQL = _POSITIONS + """
SELECT count(*) AS records FROM clean WHERE year = 2018 AND month = 7 AND speed >= 5 AND speed <= 15"""
COUNT_GEO_WINDOW_SQL = _POSITIONS + """
SELECT count(*) AS records FROM clean WHERE lon BETWEEN 23.6 AND 23.9 AND lat BETWEEN 37.7 AND 37.95"""
COUNT_JOB_SQL = COUNT_JULY_FAST_SQL

# ---------------------------------------------------------------- listings

SHOW_JULY_FAST_NEWEST_SQL = _POSITIONS + """
SELECT timestamp, vessel_id, lon, lat, speed, year, month FROM clean
WHERE year = 2018 AND month = 7 AND speed >= 15 ORDER BY timestamp DESC LIMIT 20"""
SHOW_JULY_FASTER_NEWEST_SQL = _POSITIONS + """
SELECT timestamp, vessel_id, lon, lat, speed, year, month FROM clean
WHERE year = 2018 AND month = 7 AND speed >= 20 ORDER BY timestamp DESC LIMIT 20"""
SHOW_JOB_SQL = SHOW_JULY_FAST_NEWEST_SQL
SHOW_NORTHEAST_NEWEST_SQL = _POSITIONS + """
SELECT vessel_id, speed, lon, lat FROM clean
WHERE lon > 23.6 AND lat > 37.7 ORDER BY timestamp DESC LIMIT 10"""
SHOW_VESSEL_DECEMBER_OLDEST_SQL = _POSITIONS[:-1] + "," + _BUSIEST + """
SELECT timestamp, vessel_id, lon, lat, speed, year, month FROM clean
WHERE vessel_id = (SELECT vessel_id FROM busiest) AND year = 2018 AND month = 12
ORDER BY timestamp NULLS FIRST LIMIT 30"""
SHOW_TIME_WINDOW_OLDEST_SQL = _POSITIONS + """
SELECT timestamp, vessel_id, lon, lat, speed, year, month FROM clean
WHERE timestamp >= 1530403200000 AND timestamp <= 1530489599000 ORDER BY timestamp LIMIT 25"""
SHOW_NEWEST_OVERALL_SQL = _POSITIONS + """
SELECT timestamp, vessel_id, speed FROM clean ORDER BY timestamp DESC NULLS LAST LIMIT 25"""
SHOW_JULY_NEWEST_SAMPLE_SQL = _POSITIONS + """
SELECT timestamp, vessel_id, speed, lon, lat FROM clean
WHERE year = 2018 AND month = 7 ORDER BY timestamp DESC LIMIT 20"""
VESSEL_TRACK_EXPORT_SQL = _POSITIONS[:-1] + "," + _BUSIEST + """
SELECT timestamp, lon, lat, speed, course, heading, year, month FROM clean
WHERE vessel_id = (SELECT vessel_id FROM busiest) ORDER BY timestamp NULLS FIRST"""

# ---------------------------------------------------------------- statistics

STATS_SPEED_BY_MONTH_SQL = _POSITIONS + f"""
SELECT month, {_stats(['speed'])} FROM clean WHERE year = 2018 GROUP BY month ORDER BY month LIMIT 12"""
STATS_JOB_SQL = STATS_SPEED_BY_MONTH_SQL
STATS_SPEED_BY_MONTH_BUSIEST_SQL = _POSITIONS + f"""
SELECT month, {_stats(['speed'])} FROM clean WHERE year = 2018 GROUP BY month
ORDER BY records DESC, month LIMIT 12"""
STATS_SPEED_COURSE_BY_YEAR_MONTH_SQL = _POSITIONS + f"""
SELECT year, month, {_stats(['speed', 'course'])} FROM clean GROUP BY year, month
ORDER BY year NULLS FIRST, month NULLS FIRST LIMIT 24"""
STATS_HEADING_COURSE_BY_MONTH_SQL = _POSITIONS + f"""
SELECT month, {_stats(['heading', 'course'])} FROM clean WHERE year = 2018 GROUP BY month
ORDER BY month LIMIT 12"""
STATS_SPEED_BY_HOUR_SQL = _POSITIONS + f"""
SELECT hour, {_stats(['speed'])} FROM clean WHERE year = 2018 GROUP BY hour ORDER BY hour"""
STATS_SPEED_BY_VESSEL_SQL = _POSITIONS + f"""
SELECT vessel_id, {_stats(['speed'])} FROM clean GROUP BY vessel_id ORDER BY records DESC, vessel_id LIMIT 50"""
STATS_DAILY_VOLUME_SQL = _POSITIONS + """
SELECT year, month, day, count(*) AS records FROM clean GROUP BY year, month, day"""
STATS_GLOBAL_MOVEMENT_SQL = _POSITIONS + f"""
SELECT {_stats(['speed', 'heading', 'course'])} FROM clean"""
STATS_VESSEL_BY_MONTH_SQL = _POSITIONS[:-1] + "," + _BUSIEST + f"""
SELECT year, month, {_stats(['speed'])} FROM clean WHERE vessel_id = (SELECT vessel_id FROM busiest)
GROUP BY year, month ORDER BY year NULLS FIRST, month NULLS FIRST"""
STATS_QUARANTINE_BY_REASON_MONTH_SQL = _POSITIONS + f"""
SELECT quarantine_reason_primary, year, month, {_stats(['speed'])} FROM quarantine
GROUP BY quarantine_reason_primary, year, month"""

# ---------------------------------------------------------------- benchmark run logs

RUN_SUMMARY_SQL = """
SELECT mode, run_timestamp, mode || '/' || run_timestamp AS run_dir,
  count(*) AS iterations_total,
  count_if(return_code = 0) AS iterations_ok,
  count(*) - count_if(return_code = 0) AS iterations_failed,
  coalesce(list(duration_seconds ORDER BY iteration) FILTER (WHERE return_code = 0), []::DOUBLE[])
    AS durations_seconds_ok,
  min(duration_seconds) FILTER (WHERE return_code = 0) AS duration_min_seconds_ok,
  max(duration_seconds) FILTER (WHERE return_code = 0) AS duration_max_seconds_ok,
  avg(duration_seconds) FILTER (WHERE return_code = 0) AS duration_avg_seconds_ok
FROM benchmark_iterations
GROUP BY mode, run_timestamp"""


def _size(which: str, field: str) -> str:
    return f"struct_extract(struct_extract(m.data_sizes, '{which}'), '{field}')"


_RUN_SCAN = f"""
summaries AS ({RUN_SUMMARY_SQL}),
scan AS (
  SELECT s.mode, s.run_timestamp, s.run_dir, m.benchmark_name, m.benchmark_program,
    m.benchmark_command_shell, m.master,
    {_size('raw', 'path')} AS raw_input_path,
    {_size('raw', 'content_size_bytes')} AS raw_content_size_bytes,
    {_size('raw', 'content_size_human')} AS raw_content_size_human,
    {_size('processed', 'path')} AS processed_input_path,
    {_size('processed', 'content_size_bytes')} AS processed_content_size_bytes,
    {_size('processed', 'content_size_human')} AS processed_content_size_human,
    m.repeats, s.iterations_total, s.iterations_ok, s.iterations_failed, s.durations_seconds_ok,
    s.duration_avg_seconds_ok, s.duration_min_seconds_ok, s.duration_max_seconds_ok
  FROM summaries s
  LEFT JOIN benchmark_runs m ON s.mode = m.mode AND s.run_timestamp = m.run_timestamp
  WHERE s.mode IN ('standalone', 'cluster')
)"""

RUN_LOG_SCAN_SQL = "WITH" + _RUN_SCAN + "\nSELECT * FROM scan ORDER BY mode, run_timestamp"

_LATEST = """
latest AS (
  SELECT * FROM scan QUALIFY row_number() OVER (PARTITION BY mode ORDER BY run_timestamp DESC) = 1
)"""

LATEST_RUN_PER_MODE_SQL = "WITH" + _RUN_SCAN + "," + _LATEST + "\nSELECT * FROM latest"


def _na(column: str) -> str:
    return f"CASE WHEN {column} IS NULL OR {column} = '' THEN 'n/a' ELSE {column} END"


def _group_summary(source: str) -> str:
    return f"""
named AS (SELECT *, {_na('benchmark_name')} AS bn FROM {source}),
pooled AS (
  SELECT bn, mode, avg(d) AS avg_d, min(d) AS min_d, max(d) AS max_d
  FROM (SELECT bn, mode, unnest(durations_seconds_ok) AS d FROM named)
  GROUP BY bn, mode
),
grouped AS (
  SELECT bn, mode, count(*) AS runs_included,
    CAST(sum(coalesce(iterations_ok, 0)) AS BIGINT) AS iterations_ok_total,
    CAST(sum(coalesce(iterations_total, 0)) AS BIGINT) AS iterations_total,
    array_to_string(list_sort(list_distinct(list({_na('raw_content_size_human')}))), ', ') AS raw_size,
    array_to_string(list_sort(list_distinct(list({_na('processed_content_size_human')}))), ', ')
      AS processed_size
  FROM named GROUP BY bn, mode
),
groups AS (
  SELECT g.bn AS benchmark_name, g.mode, g.runs_included, g.iterations_ok_total, g.iterations_total,
    p.avg_d AS duration_avg_seconds_ok, p.min_d AS duration_min_seconds_ok, p.max_d AS duration_max_seconds_ok,
    g.raw_size, g.processed_size
  FROM grouped g LEFT JOIN pooled p ON g.bn = p.bn AND g.mode = p.mode
)"""


RUN_GROUP_SUMMARY_SQL = (
    "WITH" + _RUN_SCAN + "," + _group_summary("scan") + "\nSELECT * FROM groups ORDER BY benchmark_name, mode"
)
RUN_REPORT_JOB_SQL = RUN_GROUP_SUMMARY_SQL
RUN_REPORT_LATEST_JOB_SQL = (
    "WITH" + _RUN_SCAN + "," + _LATEST + "," + _group_summary("latest")
    + "\nSELECT * FROM groups ORDER BY benchmark_name, mode"
)

RUN_COMPARISON_MODES_SQL = "WITH" + _RUN_SCAN + "," + _group_summary("scan") + """
SELECT benchmark_name, standalone_avg_seconds, cluster_avg_seconds,
  CASE WHEN standalone_avg_seconds = 0 THEN NULL ELSE cluster_avg_seconds / standalone_avg_seconds END AS ratio,
  cluster_avg_seconds - standalone_avg_seconds AS delta
FROM (
  SELECT benchmark_name,
    max(CASE WHEN mode = 'standalone' THEN duration_avg_seconds_ok END) AS standalone_avg_seconds,
    max(CASE WHEN mode = 'cluster' THEN duration_avg_seconds_ok END) AS cluster_avg_seconds
  FROM groups GROUP BY benchmark_name
)
ORDER BY benchmark_name"""

RUN_COMPARISON_SCALES_SQL = "WITH" + _RUN_SCAN + """,
labels AS (
  SELECT arg_min(raw_content_size_human, raw_content_size_bytes) AS base,
    arg_max(raw_content_size_human, raw_content_size_bytes) AS other
  FROM scan WHERE raw_content_size_bytes IS NOT NULL AND raw_content_size_human IS NOT NULL
),
picked AS (
  SELECT """ + _na("benchmark_name") + """ AS bn, mode, raw_content_size_human AS label,
    unnest(CASE WHEN len(durations_seconds_ok) = 0 THEN [NULL]::DOUBLE[] ELSE durations_seconds_ok END) AS d
  FROM scan, labels WHERE raw_content_size_human IN (labels.base, labels.other)
),
means AS (
  SELECT bn AS benchmark_name, mode,
    avg(d) FILTER (WHERE label = (SELECT base FROM labels)) AS base_avg_seconds,
    avg(d) FILTER (WHERE label = (SELECT other FROM labels)) AS other_avg_seconds
  FROM picked GROUP BY bn, mode
)
SELECT benchmark_name, mode, base_avg_seconds, other_avg_seconds,
  CASE WHEN base_avg_seconds = 0 THEN NULL ELSE other_avg_seconds / base_avg_seconds END AS ratio,
  other_avg_seconds - base_avg_seconds AS delta
FROM means ORDER BY benchmark_name, mode"""

RUN_REPORT_EXPORT_SQL = "WITH" + _RUN_SCAN + """
SELECT mode, run_timestamp, run_dir, nullif(benchmark_name, '') AS benchmark_name,
  nullif(benchmark_program, '') AS benchmark_program,
  nullif(benchmark_command_shell, '') AS benchmark_command_shell, nullif(master, '') AS master,
  nullif(raw_input_path, '') AS raw_input_path, raw_content_size_bytes,
  nullif(raw_content_size_human, '') AS raw_content_size_human,
  nullif(processed_input_path, '') AS processed_input_path, processed_content_size_bytes,
  nullif(processed_content_size_human, '') AS processed_content_size_human,
  repeats, iterations_total, iterations_ok, iterations_failed,
  duration_avg_seconds_ok, duration_min_seconds_ok, duration_max_seconds_ok
FROM scan"""

# ---------------------------------------------------------------- storage

DATASET_SIZE_PROFILE_SQL = """
WITH dirs AS (SELECT path FROM storage_listing WHERE is_dir),
totals AS (
  SELECT d.path,
    count_if(e.is_dir AND (e.path = d.path OR starts_with(e.path, d.path || '/'))) AS dir_count,
    count_if(NOT e.is_dir AND starts_with(e.path, d.path || '/')) AS file_count,
    CAST(coalesce(sum(CASE WHEN NOT e.is_dir AND starts_with(e.path, d.path || '/') THEN e.length END), 0)
      AS BIGINT) AS content_size_bytes
  FROM dirs d, storage_listing e
  GROUP BY d.path
),
units AS (
  SELECT *, CASE WHEN content_size_bytes >= 1099511627776 THEN 4
                 WHEN content_size_bytes >= 1073741824 THEN 3
                 WHEN content_size_bytes >= 1048576 THEN 2
                 WHEN content_size_bytes >= 1024 THEN 1 ELSE 0 END AS k
  FROM totals
),
scaled AS (
  SELECT *, CAST(content_size_bytes AS HUGEINT) * 100 // (CAST(1 AS HUGEINT) << (10 * k)) AS q,
    CAST(content_size_bytes AS HUGEINT) * 100 % (CAST(1 AS HUGEINT) << (10 * k)) AS r,
    CAST(1 AS HUGEINT) << (10 * k) AS divisor
  FROM units
)
SELECT path, dir_count, file_count, content_size_bytes,
  CASE WHEN k = 0 THEN CAST(content_size_bytes AS VARCHAR) || ' B'
       ELSE printf('%d.%02d %s',
              (q + CASE WHEN 2 * r > divisor OR (2 * r = divisor AND q % 2 = 1) THEN 1 ELSE 0 END) // 100,
              (q + CASE WHEN 2 * r > divisor OR (2 * r = divisor AND q % 2 = 1) THEN 1 ELSE 0 END) % 100,
              ['KiB', 'MiB', 'GiB', 'TiB'][k])
  END AS content_size_human
FROM scaled"""
