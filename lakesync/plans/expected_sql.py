"""Plain SQL statements of what several jobs return, for checking the jobs against.

Each constant is standard SQL over the input tables registered as views under their own
names (it runs on DuckDB as well as on Spark SQL for most statements).  They state the
result directly, row by row, without the jobs' plan shapes, so tests can compare the two.
"""

# The curated table: every dump row, op and cdc_timestamp dropped, smallints widened.
CURATED_TABLE = """
SELECT id, sport_type_name, home_team_id, away_team_id, CAST(location_id AS INT) AS location_id,
       start_date_time, start_date, CAST(sold_out AS INT) AS sold_out
FROM event_dump
"""

# Ordering of op-feed rows that share an id: newest cdc_timestamp, then greatest row.
_OP_ROW_ORDER = """cdc_timestamp DESC NULLS LAST, op DESC NULLS LAST, sport_type_name DESC NULLS LAST,
  home_team_id DESC NULLS LAST, away_team_id DESC NULLS LAST, location_id DESC NULLS LAST,
  start_date_time DESC NULLS LAST, start_date DESC NULLS LAST, sold_out DESC NULLS LAST,
  year DESC NULLS LAST, month DESC NULLS LAST, day DESC NULLS LAST"""

# One merge of op-feed day {y}-{m}-{d} into the table that {target} selects.
MERGE_OP_DAY_INTO = f"""
WITH target AS ({{target}}),
src AS (
  SELECT * FROM op_changes
  WHERE TRY_CAST(year AS INT) = {{y}} AND TRY_CAST(month AS INT) = {{m}} AND TRY_CAST(day AS INT) = {{d}}
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_OP_ROW_ORDER}) AS rn
  FROM src WHERE id IS NOT NULL
),
kept AS (
  SELECT op, id, sport_type_name, home_team_id, away_team_id, location_id, start_date_time, start_date, sold_out
  FROM ranked WHERE rn = 1
  UNION ALL
  SELECT op, id, sport_type_name, home_team_id, away_team_id, location_id, start_date_time, start_date, sold_out
  FROM src WHERE id IS NULL
)
SELECT t.* FROM target t WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.id = t.id)
UNION ALL
SELECT t.id, k.sport_type_name, k.home_team_id, t.away_team_id, k.location_id, k.start_date_time,
       k.start_date, k.sold_out
FROM target t JOIN kept k ON t.id = k.id
WHERE k.op IS NULL OR k.op <> 'D'
UNION ALL
SELECT k.id, k.sport_type_name, k.home_team_id, k.away_team_id, k.location_id, k.start_date_time,
       k.start_date, CAST(NULL AS INT)
FROM kept k WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.id = k.id)
"""

# One merge of op-feed day {y}-{m}-{d} into the curated table.
MERGE_OP_DAY = MERGE_OP_DAY_INTO.replace("{target}", CURATED_TABLE)

# The whole op feed collapsed to the newest change per non-null id.
COMPACT_CHANGE_LOG = f"""
WITH keyed AS (
  SELECT *, printf('%04d-%02d-%02d', TRY_CAST(year AS INT), TRY_CAST(month AS INT), TRY_CAST(day AS INT)) AS day_key
  FROM op_changes WHERE id IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC NULLS LAST, day_key DESC NULLS LAST,
    {_OP_ROW_ORDER.replace('cdc_timestamp DESC NULLS LAST, ', '')}) AS rn
  FROM keyed
)
SELECT id, op, cdc_timestamp, sport_type_name, home_team_id, away_team_id, location_id, start_date_time,
       start_date, sold_out, day_key
FROM ranked WHERE rn = 1
"""

# One op-feed day {y}-{m}-{d} by integer partition values, every row as stored.
OP_FEED_DAY = """
SELECT * FROM op_changes
WHERE TRY_CAST(year AS INT) = {y} AND TRY_CAST(month AS INT) = {m} AND TRY_CAST(day AS INT) = {d}
"""

# One envelope-feed day by its exact zero-padded partition strings '{y}', '{m}', '{d}'.
ENVELOPE_FEED_DAY = """
SELECT * FROM envelope_changes WHERE year = '{y}' AND month = '{m}' AND day = '{d}'
"""

# The dump's distinct rows, NULLs equal.
DISTINCT_DUMP_ROWS = "SELECT DISTINCT * FROM event_dump"

# Failed dump rules per id with their row counts.
DUMP_RULE_FAILURES = """
WITH broken AS (
  SELECT 'null_id' AS rule, id FROM event_dump WHERE id IS NULL
  UNION ALL
  SELECT 'date_mismatch', id FROM event_dump
  WHERE start_date IS NOT NULL AND start_date_time IS NOT NULL AND start_date <> CAST(start_date_time AS DATE)
  UNION ALL
  SELECT 'bad_op', id FROM event_dump WHERE op IS NULL OR op <> 'I'
  UNION ALL
  SELECT 'bad_sold_out', id FROM event_dump WHERE sold_out IS NOT NULL AND sold_out NOT IN (0, 1)
),
per_id_values AS (
  SELECT id, count(*) AS n FROM (SELECT DISTINCT * FROM event_dump WHERE id IS NOT NULL) GROUP BY id
)
SELECT rule, id, count(*) AS rows FROM broken GROUP BY rule, id
UNION ALL
SELECT 'duplicate_id', e.id, count(*) FROM event_dump e JOIN per_id_values v ON e.id = v.id
WHERE v.n >= 2 GROUP BY e.id
"""

# Text change lines cleaned, split and typed by the positional layout; {select} picks the
# output from the typed lines (see PARSED_LINES and REJECTED_LINES).
_TYPED_LINES = r"""
WITH cleaned AS (
  SELECT file_name, line_no, partition_date, line,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r+$', '') AS cl
  FROM change_lines
),
split AS (
  SELECT *, string_split(cl, ',') AS f FROM cleaned
  WHERE NOT regexp_matches(cl, '^\s*$')
    AND cl <> 'op,cdc_timestamp,id,sport_type_name,home_team_id,away_team_id,location_id,start_date_time,start_date,sold_out'
),
typed AS (
  SELECT file_name, line_no, partition_date, line, len(f) AS n, f,
    NULLIF(f[1], '') AS op,
    CASE WHEN regexp_matches(f[2], '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
         THEN TRY_CAST(replace(f[2], 'T', ' ') AS TIMESTAMP) END AS cdc_timestamp,
    CASE WHEN regexp_matches(f[3], '^[+-]?\d+$') THEN TRY_CAST(f[3] AS BIGINT) END AS id,
    NULLIF(f[4], '') AS sport_type_name,
    CASE WHEN regexp_matches(f[5], '^[+-]?\d+$') THEN TRY_CAST(f[5] AS INTEGER) END AS home_team_id,
    CASE WHEN regexp_matches(f[6], '^[+-]?\d+$') THEN TRY_CAST(f[6] AS INTEGER) END AS away_team_id,
    CASE WHEN regexp_matches(f[7], '^[+-]?\d+$') THEN TRY_CAST(f[7] AS SMALLINT) END AS location_id,
    CASE WHEN regexp_matches(f[8], '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
         THEN TRY_CAST(replace(f[8], 'T', ' ') AS TIMESTAMP) END AS start_date_time,
    CASE WHEN regexp_matches(f[9], '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(f[9] AS DATE) END AS start_date,
    CASE WHEN regexp_matches(f[10], '^[+-]?\d+$') THEN TRY_CAST(f[10] AS SMALLINT) END AS sold_out
  FROM split
),
judged AS (
  SELECT *,
    (f[2] <> '' AND cdc_timestamp IS NULL) OR (f[3] <> '' AND id IS NULL)
    OR (f[5] <> '' AND home_team_id IS NULL) OR (f[6] <> '' AND away_team_id IS NULL)
    OR (f[7] <> '' AND location_id IS NULL) OR (f[8] <> '' AND start_date_time IS NULL)
    OR (f[9] <> '' AND start_date IS NULL) OR (f[10] <> '' AND sold_out IS NULL) AS bad
  FROM typed
)
{select}
"""

# Typed rows of every text line with exactly ten fields.
PARSED_LINES = _TYPED_LINES.replace("{select}", """
SELECT file_name, line_no, partition_date, op, cdc_timestamp, id, sport_type_name, home_team_id, away_team_id,
       location_id, start_date_time, start_date, sold_out
FROM judged WHERE n = 10
""")

# Text lines that cannot be loaded cleanly, with the reason.
REJECTED_LINES = _TYPED_LINES.replace("{select}", """
SELECT file_name, line_no, partition_date, line, CASE WHEN n <> 10 THEN 'field_count' ELSE 'bad_value' END AS reason
FROM judged WHERE n <> 10 OR bad
""")

_OP_DAY_KEY = "printf('%04d-%02d-%02d', TRY_CAST(year AS INT), TRY_CAST(month AS INT), TRY_CAST(day AS INT))"

# Late op-feed rows per partition day and days of lateness.
LATE_CHANGE_COUNTS = f"""
WITH k AS (
  SELECT id, {_OP_DAY_KEY} AS day_key, CAST(cdc_timestamp AS DATE) AS change_day FROM op_changes
)
SELECT day_key, CAST(CAST(day_key AS DATE) - change_day AS INTEGER) AS days_late, count(*) AS rows,
       count(DISTINCT id) AS ids
FROM k WHERE change_day < CAST(day_key AS DATE) GROUP BY 1, 2
"""

# Ids changed two or more times in one op-feed day, with ties at the newest change time.
REPEATED_KEYS_PER_DAY = f"""
WITH k AS (SELECT *, {_OP_DAY_KEY} AS day_key FROM op_changes WHERE id IS NOT NULL),
counted AS (SELECT day_key, id, count(*) AS rows FROM k GROUP BY 1, 2 HAVING count(*) >= 2),
d AS (SELECT DISTINCT * FROM k),
per_key AS (SELECT day_key, id, count(*) AS distinct_rows, max(cdc_timestamp) AS newest FROM d GROUP BY 1, 2),
at_newest AS (
  SELECT d.day_key, d.id, count(*) AS n FROM d JOIN per_key p ON d.day_key = p.day_key AND d.id = p.id
  WHERE d.cdc_timestamp = p.newest OR (p.newest IS NULL AND d.cdc_timestamp IS NULL)
  GROUP BY 1, 2
)
SELECT c.day_key, c.id, c.rows, p.distinct_rows, a.n >= 2 AS tied
FROM counted c JOIN per_key p ON c.day_key = p.day_key AND c.id = p.id
JOIN at_newest a ON c.day_key = a.day_key AND c.id = a.id
"""

# The ten ids with most op-feed rows, ties by smaller id.
TOP_CHANGED_IDS = f"""
SELECT CAST(row_number() OVER (ORDER BY changes DESC, id) AS INTEGER) AS rank, id, changes, days
FROM (SELECT id, count(*) AS changes, count(DISTINCT {_OP_DAY_KEY}) AS days
      FROM op_changes WHERE id IS NOT NULL GROUP BY id)
ORDER BY changes DESC, id LIMIT 10
"""

# Envelope rows whose ticket status contradicts sold_out or __op.
STATUS_CONTRADICTIONS = r"""
WITH s AS (SELECT *, lower(regexp_replace(ticket_status, '^\s+|\s+$', '', 'g')) AS st FROM envelope_changes)
SELECT id, __op, sold_out, ticket_status, year, month, day FROM s
WHERE (st = 'sold_out' AND (sold_out IS NULL OR sold_out <> 1))
   OR (st = 'on_sale' AND (sold_out IS NULL OR sold_out <> 0))
   OR (st = 'cancelled' AND (__op IS NULL OR __op <> 'd'))
   OR (__op = 'd' AND (st IS NULL OR st <> 'cancelled'))
"""

# Rows and distinct ids breaking each envelope rule.
ENVELOPE_RULE_COUNTS = r"""
WITH checked AS (
  SELECT id,
    id IS NULL AS null_id,
    __op IS NULL OR __op NOT IN ('c', 'u', 'd', 'r') AS bad_op,
    __deleted IS NULL OR ((__deleted = 'true') <> COALESCE(__op = 'd', false)) AS deleted_mismatch,
    NOT COALESCE(regexp_matches(start_date_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
      AND TRY_CAST(regexp_replace(start_date_time, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) IS NOT NULL, false)
      AS bad_start_time,
    NOT COALESCE(regexp_matches(cdc_timestamp, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$')
      AND TRY_CAST(replace(cdc_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false) AS bad_change_time,
    NOT (regexp_matches(month, '^\d{2}$') AND regexp_matches(day, '^\d{2}$')) AS unpadded_partition
  FROM envelope_changes
),
broken AS (
  SELECT id, 'null_id' AS rule FROM checked WHERE null_id
  UNION ALL SELECT id, 'bad_op' FROM checked WHERE bad_op
  UNION ALL SELECT id, 'deleted_mismatch' FROM checked WHERE deleted_mismatch
  UNION ALL SELECT id, 'bad_start_time' FROM checked WHERE bad_start_time
  UNION ALL SELECT id, 'bad_change_time' FROM checked WHERE bad_change_time
  UNION ALL SELECT id, 'unpadded_partition' FROM checked WHERE unpadded_partition
)
SELECT r.rule, count(b.rule) AS rows, count(DISTINCT b.id) AS ids
FROM (VALUES ('null_id'), ('bad_op'), ('deleted_mismatch'), ('bad_start_time'), ('bad_change_time'),
             ('unpadded_partition')) r(rule)
LEFT JOIN broken b ON b.rule = r.rule GROUP BY r.rule
"""

# Feed days holding a non-empty data file, with file count and bytes.
FEED_DAYS_IN_LISTING = r"""
WITH f AS (
  SELECT key, size, regexp_extract(key, '^topics/tix\.events\.ticket_event/year=(\d+)/month=(\d+)/day=(\d+)/',
                                   ['y', 'm', 'd']) AS p
  FROM object_listing
  WHERE starts_with(key, 'topics/tix.events.ticket_event/') AND suffix(key, '.parquet')
    AND regexp_matches(key, '^topics/tix\.events\.ticket_event/year=\d+/month=\d+/day=\d+/')
)
SELECT printf('%04d-%02d-%02d', CAST(p.y AS INT), CAST(p.m AS INT), CAST(p.d AS INT)) AS day_key,
       count(*) AS files, sum(size) AS bytes
FROM f WHERE size > 0 GROUP BY 1
"""

# Versions of the manifest with a body, newest first, and their distinct days.
_MANIFEST_DAYS = """
WITH v AS (
  SELECT version_id, last_modified,
         list_distinct(CAST(json_extract(body, '$.Partitions') AS VARCHAR[])) AS days,
         row_number() OVER (ORDER BY last_modified DESC, version_id DESC) AS age
  FROM manifest_versions WHERE body IS NOT NULL
)
"""

# Day keys of the newest manifest version.
CURRENT_MANIFEST_DAYS = _MANIFEST_DAYS + "SELECT DISTINCT unnest(days) AS day_key FROM v WHERE age = 1"

# Day keys of the second-newest manifest version.
PREVIOUS_MANIFEST_DAYS = _MANIFEST_DAYS + "SELECT DISTINCT unnest(days) AS day_key FROM v WHERE age = 2"

# Keep, delete and add actions of the catalog against the manifest versions.
RECONCILE_ACTIONS = _MANIFEST_DAYS + """,
k AS (SELECT DISTINCT replace(partition_values, '/', '-') AS day_key FROM catalog_partitions
      WHERE table_name = 'ticket_changes'),
m AS (SELECT DISTINCT unnest(days) AS day_key FROM v WHERE age = 1),
p AS (SELECT DISTINCT unnest(days) AS day_key FROM v WHERE age = 2)
SELECT day_key, 'keep' AS action FROM k WHERE day_key IN (SELECT day_key FROM m)
UNION ALL
SELECT day_key, 'delete' FROM k WHERE day_key NOT IN (SELECT day_key FROM m)
UNION ALL
SELECT day_key, 'add' FROM m WHERE day_key NOT IN (SELECT day_key FROM p)
"""

# One merge of envelope-feed day '{y}-{m}-{d}' (zero-padded strings) into the table that
# {target} selects.
MERGE_ENVELOPE_DAY_INTO = r"""
WITH target AS ({target}),
src AS (SELECT * FROM envelope_changes WHERE year = '{y}' AND month = '{m}' AND day = '{d}'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC NULLS LAST, op DESC NULLS LAST,
    cdc_timestamp DESC NULLS LAST, sport_type_name DESC NULLS LAST, home_team_id DESC NULLS LAST,
    away_team_id DESC NULLS LAST, location_id DESC NULLS LAST, start_date_time DESC NULLS LAST,
    start_date DESC NULLS LAST, sold_out DESC NULLS LAST, __deleted DESC NULLS LAST, __op DESC NULLS LAST,
    ticket_status DESC NULLS LAST, year DESC NULLS LAST, month DESC NULLS LAST, day DESC NULLS LAST) AS rn
  FROM src WHERE id IS NOT NULL
),
chosen AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1 UNION ALL SELECT * FROM src WHERE id IS NULL),
kept AS (
  SELECT __op, id, sport_type_name, home_team_id, away_team_id, location_id, sold_out,
    CASE WHEN regexp_matches(start_date_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
         THEN TRY_CAST(regexp_replace(start_date_time, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS sdt
  FROM chosen
)
SELECT t.* FROM target t WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.id = t.id)
UNION ALL
SELECT t.id, k.sport_type_name, k.home_team_id, t.away_team_id, k.location_id, k.sdt, CAST(k.sdt AS DATE), k.sold_out
FROM target t JOIN kept k ON t.id = k.id WHERE k.__op IS NULL OR k.__op <> 'd'
UNION ALL
SELECT k.id, k.sport_type_name, k.home_team_id, k.away_team_id, k.location_id, k.sdt, CAST(k.sdt AS DATE), CAST(NULL AS INT)
FROM kept k WHERE k.__op = 'c' AND NOT EXISTS (SELECT 1 FROM target t WHERE t.id = k.id)
"""

# One merge of envelope-feed day '{y}-{m}-{d}' into the curated table.
MERGE_ENVELOPE_DAY = MERGE_ENVELOPE_DAY_INTO.replace("{target}", CURATED_TABLE)

# Curated rows whose sport name does not read as a number.
ROWS_WITHOUT_NUMERIC_SPORT = r"""
SELECT * FROM (""" + CURATED_TABLE + r""")
WHERE sport_type_name IS NULL
   OR NOT regexp_matches(sport_type_name, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
"""

# Each job run's duration and attempt number.
RUN_DURATIONS = """
SELECT r.run_id, r.kind, r.day_key, r.state,
       (epoch_us(r.finished_at) - epoch_us(r.submitted_at)) / 1e6 AS seconds,
       CAST(1 + (SELECT count(*) FROM merge_runs o WHERE o.kind = r.kind
                 AND o.day_key IS NOT DISTINCT FROM r.day_key AND o.submitted_at < r.submitted_at) AS INTEGER) AS attempt
FROM merge_runs r
"""

# Op-feed days without a successful merge run.
DAYS_NEVER_MERGED = """
WITH days AS (
  SELECT DISTINCT printf('%04d-%02d-%02d', TRY_CAST(year AS INT), TRY_CAST(month AS INT), TRY_CAST(day AS INT)) AS day_key
  FROM op_changes
),
m AS (SELECT * FROM merge_runs WHERE kind = 'merge')
SELECT d.day_key,
       (SELECT count(*) FROM m WHERE m.day_key = d.day_key) AS attempts,
       (SELECT state FROM m WHERE m.day_key = d.day_key ORDER BY submitted_at DESC LIMIT 1) AS last_state
FROM days d
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.day_key = d.day_key AND m.state = 'SUCCEEDED')
"""

# Days merged successfully twice or more, or whose first success came after a later day's.
REPEATED_OR_REORDERED_DAYS = """
WITH per_day AS (
  SELECT day_key, count(*) FILTER (WHERE state = 'SUCCEEDED') AS successes,
         min(finished_at) FILTER (WHERE state = 'SUCCEEDED') AS first_success
  FROM merge_runs WHERE kind = 'merge' GROUP BY day_key
),
flagged AS (
  SELECT p.*, EXISTS (SELECT 1 FROM per_day o WHERE o.day_key > p.day_key AND o.first_success < p.first_success)
         AS out_of_order
  FROM per_day p
)
SELECT day_key, successes, first_success, out_of_order FROM flagged WHERE successes > 1 OR out_of_order
"""

# Every catalog row's location against the one its values imply.
CATALOG_LOCATIONS = r"""
WITH v AS (SELECT *, string_split(partition_values, '/') AS p FROM catalog_partitions)
SELECT table_name, partition_values, location,
  COALESCE(location = CASE
    WHEN table_name = 'ticket_changes' AND len(p) = 3
      THEN 'objstore://cdc-landing/topics/tix.events.ticket_event/year=' || p[1] || '/month=' || p[2] || '/day=' || p[3] || '/'
    WHEN table_name = 'ticket_changes_text' AND len(p) = 1 THEN 'objstore://cdc-landing/cdc/' || p[1] || '/'
  END, false) AS location_ok,
  CASE WHEN len(p) = 3 THEN regexp_matches(p[1], '^\d{4}$') AND regexp_matches(p[2], '^\d{2}$')
                            AND regexp_matches(p[3], '^\d{2}$')
       WHEN len(p) = 1 THEN regexp_matches(p[1], '^\d{4}-\d{2}-\d{2}$')
       ELSE false END AS padded
FROM v
"""

_LISTED_FEED_FILES = r"""
WITH listed AS (
  SELECT key, size,
    CASE WHEN starts_with(key, 'topics/tix.events.ticket_event/') AND suffix(key, '.parquet')
          AND regexp_matches(key, '^topics/tix\.events\.ticket_event/year=\d+/month=\d+/day=\d+/')
    THEN printf('%04d-%02d-%02d',
      CAST(regexp_extract(key, '^topics/tix\.events\.ticket_event/year=(\d+)/', 1) AS INT),
      CAST(regexp_extract(key, '^topics/tix\.events\.ticket_event/year=\d+/month=(\d+)/', 1) AS INT),
      CAST(regexp_extract(key, '^topics/tix\.events\.ticket_event/year=\d+/month=\d+/day=(\d+)/', 1) AS INT))
    END AS day_key
  FROM object_listing
)
"""

# Every listed object, marked feed file or not, data or not, with its feed day.
LISTED_FEED_FILES = _LISTED_FEED_FILES + """
SELECT key, size, day_key IS NOT NULL AS is_feed, day_key IS NOT NULL AND size > 0 AS is_data, day_key FROM listed
"""

# Feed files and catalog registrations per day, with the audit status.
FEED_DAY_AUDIT = _LISTED_FEED_FILES + """,
files AS (
  SELECT day_key, count(*) AS files, count(*) FILTER (WHERE size = 0) AS empty_files,
         count(*) FILTER (WHERE size > 0) AS data_files
  FROM listed WHERE day_key IS NOT NULL GROUP BY day_key
),
reg AS (
  SELECT printf('%04d-%02d-%02d', TRY_CAST(p[1] AS INT), TRY_CAST(p[2] AS INT), TRY_CAST(p[3] AS INT)) AS day_key,
         count(*) AS registrations
  FROM (SELECT string_split(partition_values, '/') AS p FROM catalog_partitions WHERE table_name = 'ticket_changes')
  WHERE len(p) = 3 AND TRY_CAST(p[1] AS INT) IS NOT NULL AND TRY_CAST(p[2] AS INT) IS NOT NULL
    AND TRY_CAST(p[3] AS INT) IS NOT NULL
  GROUP BY 1
)
SELECT COALESCE(f.day_key, r.day_key) AS day_key, COALESCE(f.files, 0) AS files,
       COALESCE(f.empty_files, 0) AS empty_files, COALESCE(r.registrations, 0) AS registrations,
       CASE WHEN COALESCE(r.registrations, 0) > 0 AND COALESCE(f.data_files, 0) = 0 THEN 'missing_files'
            WHEN COALESCE(f.data_files, 0) > 0 AND COALESCE(r.registrations, 0) = 0 THEN 'unregistered'
            WHEN r.registrations >= 2 THEN 'duplicate_registration'
            ELSE 'ok' END AS status
FROM files f FULL OUTER JOIN reg r ON f.day_key = r.day_key
"""

# The rows one merge of op-feed day {y}-{m}-{d} keeps, matched against the table {target}
# selects: target rows per id and what the merge does with each kept row.
MATCH_OP_DAY_INTO = f"""
WITH target AS ({{target}}),
src AS (
  SELECT * FROM op_changes
  WHERE TRY_CAST(year AS INT) = {{y}} AND TRY_CAST(month AS INT) = {{m}} AND TRY_CAST(day AS INT) = {{d}}
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_OP_ROW_ORDER}) AS rn
  FROM src WHERE id IS NOT NULL
),
kept AS (
  SELECT id, op, cdc_timestamp FROM ranked WHERE rn = 1
  UNION ALL
  SELECT id, op, cdc_timestamp FROM src WHERE id IS NULL
),
counted AS (
  SELECT k.id, k.op, k.cdc_timestamp,
         (SELECT count(*) FROM target t WHERE t.id = k.id) AS target_rows
  FROM kept k
)
SELECT id, op, cdc_timestamp, target_rows,
       CASE WHEN target_rows = 0 THEN 'inserted' WHEN op = 'D' THEN 'deleted' ELSE 'updated' END AS outcome
FROM counted
"""

# Kept rows of op-feed day {y}-{m}-{d} matched against the curated table.
MATCH_OP_DAY = MATCH_OP_DAY_INTO.replace("{target}", CURATED_TABLE)

# Register, unregister and merge actions of one incremental sync.
SYNC_ACTIONS = "WITH feed AS (SELECT day_key FROM (" + FEED_DAYS_IN_LISTING + """)),
registered AS (
  SELECT DISTINCT printf('%04d-%02d-%02d', TRY_CAST(p[1] AS INT), TRY_CAST(p[2] AS INT), TRY_CAST(p[3] AS INT)) AS day_key
  FROM (SELECT string_split(partition_values, '/') AS p FROM catalog_partitions WHERE table_name = 'ticket_changes')
  WHERE len(p) = 3 AND TRY_CAST(p[1] AS INT) IS NOT NULL AND TRY_CAST(p[2] AS INT) IS NOT NULL
    AND TRY_CAST(p[3] AS INT) IS NOT NULL
),
merged AS (SELECT DISTINCT day_key FROM merge_runs WHERE kind = 'merge' AND state = 'SUCCEEDED' AND day_key IS NOT NULL)
SELECT day_key, 'register' AS action FROM feed WHERE day_key NOT IN (SELECT day_key FROM registered)
UNION ALL
SELECT day_key, 'unregister' FROM registered WHERE day_key NOT IN (SELECT day_key FROM feed)
UNION ALL
SELECT day_key, 'merge' FROM feed WHERE day_key NOT IN (SELECT day_key FROM merged)
"""

# Files, bytes and sizes per top-level area and feed day.
STORAGE_PROFILE = _LISTED_FEED_FILES + """
SELECT CASE WHEN starts_with(key, 'topics/') THEN split_part(key, '/', 1) || '/' || split_part(key, '/', 2)
            ELSE split_part(key, '/', 1) END AS area,
       day_key, count(*) AS files, sum(size) AS bytes, count(*) FILTER (WHERE size = 0) AS zero_byte,
       sum(size) / count(*) AS mean_bytes
FROM listed GROUP BY 1, 2
"""

# Non-empty feed files last written more than {hours} hours after their day began.
LATE_FEED_FILES = _LISTED_FEED_FILES.replace("SELECT key, size,", "SELECT key, size, last_modified,") + """
SELECT key, day_key, last_modified,
       (epoch_us(last_modified) - epoch_us(CAST(day_key AS TIMESTAMP))) / 3600e6 AS hours_late
FROM listed
WHERE day_key IS NOT NULL AND size > 0
  AND (epoch_us(last_modified) - epoch_us(CAST(day_key AS TIMESTAMP))) / 3600e6 > {hours}
"""

# Manifest versions with their day counts and the days added, dropped and malformed.
MANIFEST_CHANGES = r"""
WITH v AS (
  SELECT version_id, last_modified,
         list_distinct(COALESCE(CAST(json_extract(body, '$.Partitions') AS VARCHAR[]), [])) AS days
  FROM manifest_versions WHERE body IS NOT NULL
),
s AS (
  SELECT *, CAST(row_number() OVER (ORDER BY last_modified, version_id) AS INTEGER) AS seq,
         COALESCE(lag(days) OVER (ORDER BY last_modified, version_id), CAST([] AS VARCHAR[])) AS prev
  FROM v
)
SELECT version_id, last_modified, seq, CAST(len(days) AS INTEGER) AS days,
       list_sort(list_filter(days, lambda x: NOT list_contains(prev, x))) AS added,
       list_sort(list_filter(prev, lambda x: NOT list_contains(days, x))) AS dropped,
       list_sort(list_filter(days, lambda x: NOT (regexp_matches(x, '^\d{4}-\d{2}-\d{2}$')
                                            AND TRY_CAST(x AS DATE) IS NOT NULL))) AS malformed
FROM s
"""

# Feed partitions of the catalog after registering every uncovered feed day.
REGISTERED_AFTER = "WITH feed AS (SELECT day_key FROM (" + FEED_DAYS_IN_LISTING + """)),
rows AS (SELECT partition_values, location, string_split(partition_values, '/') AS p
         FROM catalog_partitions WHERE table_name = 'ticket_changes'),
covered AS (
  SELECT printf('%04d-%02d-%02d', TRY_CAST(p[1] AS INT), TRY_CAST(p[2] AS INT), TRY_CAST(p[3] AS INT)) AS day_key
  FROM rows WHERE len(p) = 3 AND TRY_CAST(p[1] AS INT) IS NOT NULL AND TRY_CAST(p[2] AS INT) IS NOT NULL
    AND TRY_CAST(p[3] AS INT) IS NOT NULL
)
SELECT DISTINCT partition_values, location, false AS added FROM rows
UNION ALL
SELECT replace(day_key, '-', '/'),
       'objstore://cdc-landing/topics/tix.events.ticket_event/year=' || split_part(day_key, '-', 1)
         || '/month=' || split_part(day_key, '-', 2) || '/day=' || split_part(day_key, '-', 3) || '/', true
FROM feed WHERE day_key NOT IN (SELECT day_key FROM covered)
"""

# Feed partitions of the catalog left after dropping the days the current manifest lacks.
UNREGISTERED_AFTER = _MANIFEST_DAYS + """,
m AS (SELECT DISTINCT unnest(days) AS day_key FROM v WHERE age = 1)
SELECT DISTINCT partition_values, location FROM catalog_partitions
WHERE table_name = 'ticket_changes' AND replace(partition_values, '/', '-') IN (SELECT day_key FROM m)
"""

# Op-feed day {y}-{m}-{d} merged under caller clauses: delete on 'D' or 'd'; update the
# start columns when the start differs; else update sold_out; insert 'I' and 'U' changes.
CUSTOM_CLAUSE_MERGE = MERGE_OP_DAY_INTO.replace("{target}", CURATED_TABLE).split("SELECT t.* FROM target t")[0] + """
SELECT t.* FROM target t WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.id = t.id)
UNION ALL
SELECT t.id, t.sport_type_name, t.home_team_id, t.away_team_id, t.location_id,
       CASE WHEN k.start_date_time IS DISTINCT FROM t.start_date_time THEN k.start_date_time ELSE t.start_date_time END,
       CASE WHEN k.start_date_time IS DISTINCT FROM t.start_date_time THEN k.start_date ELSE t.start_date END,
       CASE WHEN k.start_date_time IS DISTINCT FROM t.start_date_time THEN t.sold_out ELSE k.sold_out END
FROM target t JOIN kept k ON t.id = k.id WHERE k.op IS NULL OR k.op NOT IN ('D', 'd')
UNION ALL
SELECT k.id, k.sport_type_name, k.home_team_id, k.away_team_id, k.location_id, k.start_date_time, k.start_date,
       k.sold_out
FROM kept k WHERE k.op IN ('I', 'U') AND NOT EXISTS (SELECT 1 FROM target t WHERE t.id = k.id)
"""

# Op-feed rows, distinct ids and newest change time per partition day and op.
CHANGE_COUNTS_PER_DAY_AND_OP = f"""
SELECT {_OP_DAY_KEY} AS day_key, op, count(*) AS rows, count(DISTINCT id) AS ids, max(cdc_timestamp) AS last_change
FROM op_changes GROUP BY 1, 2
"""

# Feed days with non-empty data files, their bytes and first and last write.
FEED_FILE_DAYS_WRITTEN = _LISTED_FEED_FILES.replace("SELECT key, size,", "SELECT key, size, last_modified,") + """
SELECT day_key, count(*) AS files, sum(size) AS bytes, min(last_modified) AS first_written,
       max(last_modified) AS last_written
FROM listed WHERE day_key IS NOT NULL AND size > 0 GROUP BY day_key
"""

# Parsed lines of the text partition '{day}', read from the files under its catalog location.
TEXT_PARTITION_ROWS = PARSED_LINES.replace(
    "FROM change_lines\n),",
    """FROM change_lines
  WHERE EXISTS (SELECT 1 FROM catalog_partitions c
                WHERE c.table_name = 'ticket_changes_text' AND c.partition_values = '{day}'
                  AND starts_with(c.location, 'objstore://cdc-landing/')
                  AND starts_with(change_lines.file_name, substr(c.location, length('objstore://cdc-landing/') + 1)))
),""", 1).replace("SELECT file_name, line_no, partition_date, op,", "SELECT file_name, line_no, '{day}' AS partition_date, op,", 1)

# The curated table as loaded from the dump's text lines.
CURATED_FROM_LINES = f"""
SELECT id, sport_type_name, home_team_id, away_team_id, CAST(location_id AS INT) AS location_id, start_date_time,
       start_date, CAST(sold_out AS INT) AS sold_out
FROM ({PARSED_LINES.replace("FROM change_lines", "FROM (SELECT *, NULL AS partition_date FROM dump_lines)")})
"""

# First sell-out per event not sold out in the dump, over all changes but deletes.
SELL_OUT_TIMES = """
WITH sold AS (
    SELECT id, cdc_timestamp AS sold_out_at, start_date_time AS begins FROM op_changes
    WHERE sold_out = 1 AND id IS NOT NULL AND cdc_timestamp IS NOT NULL AND op IS DISTINCT FROM 'D'
      AND id NOT IN (SELECT id FROM event_dump WHERE sold_out = 1 AND id IS NOT NULL)),
first AS (SELECT id, min(sold_out_at) AS sold_out_at FROM sold GROUP BY id)
SELECT id, sold_out_at, max(begins) AS start_date_time,
       date_diff('microsecond', sold_out_at, max(begins)) / 3600000000.0 AS hours_before_start
FROM first JOIN sold USING (id, sold_out_at) GROUP BY id, sold_out_at
"""

# Text partitions once {day} points to {location}, with the parsed rows that lie there.
TEXT_PARTITIONS_HELD = f"""
WITH parsed AS ({PARSED_LINES}),
pointed AS (
    SELECT partition_values, location FROM catalog_partitions
    WHERE table_name = 'ticket_changes_text' AND partition_values != '{{day}}' UNION ALL SELECT '{{day}}', '{{location}}')
SELECT partition_values, location, count(file_name) AS rows
FROM pointed LEFT JOIN parsed ON starts_with(file_name, replace(location, 'objstore://cdc-landing/', ''))
GROUP BY ALL
"""

# What each declared table and registered partition shows, by its location.
DECLARED_TABLE_COUNTS = f"""
WITH parsed AS ({PARSED_LINES}),
places AS (SELECT DISTINCT table_name, partition_values, replace(location, 'objstore://cdc-landing/', '') AS place FROM catalog_partitions),
landed AS (
    SELECT id, 'topics/tix.events.ticket_event/year=' || year || '/month=' || month || '/day=' || day || '/' AS place FROM envelope_changes)
SELECT 'full_load' AS table_name, NULL AS partition_values, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM event_dump
UNION ALL
SELECT 'text_changes', partition_values, count(file_name), count(DISTINCT id)
FROM places LEFT JOIN parsed ON starts_with(file_name, place) WHERE table_name = 'ticket_changes_text' GROUP BY partition_values
UNION ALL
SELECT 'envelope_feed', partition_values, count(landed.place), count(DISTINCT id)
FROM places LEFT JOIN landed USING (place) WHERE table_name = 'ticket_changes' GROUP BY partition_values
"""

# Events by their newest version up to {instant}.
SOURCE_STATE = """
WITH versions AS (
    SELECT *, 0 AS changed FROM event_dump UNION ALL SELECT * EXCLUDE (year, month, day), 1 FROM op_changes),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC NULLS LAST, changed DESC, op DESC NULLS LAST,
        sport_type_name DESC NULLS LAST, home_team_id DESC NULLS LAST, away_team_id DESC NULLS LAST, location_id DESC NULLS LAST,
        start_date_time DESC NULLS LAST, start_date DESC NULLS LAST, sold_out DESC NULLS LAST) AS place
    FROM versions WHERE id IS NOT NULL AND (cdc_timestamp IS NULL OR cdc_timestamp <= TIMESTAMP '{instant}'))
SELECT id, sport_type_name, home_team_id, away_team_id, location_id, start_date_time, start_date, sold_out
FROM ranked WHERE place = 1 AND (changed = 0 OR op IS DISTINCT FROM 'D')
"""

# All feeds' changes in one log; times of the envelope feed lose their offset before they are read.
UNIFIED_CHANGES = f"""
WITH parsed AS ({PARSED_LINES}),
envelope AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(cdc_timestamp, '{{time}}') THEN TRY_CAST(replace(cdc_timestamp[:19], 'T', ' ') || regexp_extract(cdc_timestamp, '[.][0-9]+') AS TIMESTAMP) END AS cdc_timestamp,
        CASE WHEN regexp_full_match(start_date_time, '{{time}}') THEN TRY_CAST(replace(start_date_time[:19], 'T', ' ') || regexp_extract(start_date_time, '[.][0-9]+') AS TIMESTAMP) END AS start_date_time)
    FROM envelope_changes),
changes AS (
    SELECT 'text' AS feed, partition_date AS day_key, CASE WHEN op = 'D' THEN 'delete' ELSE 'upsert' END AS action, cdc_timestamp,
        NULL::BIGINT AS source_ts_ms, id, sport_type_name, home_team_id, away_team_id, location_id, start_date_time, start_date, sold_out
    FROM parsed
    UNION ALL
    SELECT 'op', concat_ws('-', year, lpad(month, 2, '0'), lpad(day, 2, '0')), CASE WHEN op = 'D' THEN 'delete' ELSE 'upsert' END, cdc_timestamp,
        NULL, id, sport_type_name, home_team_id, away_team_id, location_id, start_date_time, start_date, sold_out
    FROM op_changes
    UNION ALL
    SELECT 'envelope', concat_ws('-', year, lpad(month, 2, '0'), lpad(day, 2, '0')),
        CASE WHEN __op = 'd' THEN 'delete' WHEN __op = 'c' THEN 'upsert' ELSE 'update' END, cdc_timestamp,
        __source_ts_ms, id, sport_type_name, home_team_id, away_team_id, location_id, start_date_time, start_date_time::DATE, sold_out
    FROM envelope)
SELECT *, count(*) AS deliveries FROM changes GROUP BY ALL
""".replace("{time}", "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?")
