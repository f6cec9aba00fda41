"""DuckDB SQL reference implementations of the data quality checks, used by the tests."""

from starload.plans.stages_sql import FLAT_DOCUMENTS
from starload.postings import rules_sql as sql
from starload.postings.schema import EXPORT_COLUMNS, FIELDS, REQUIRED_FIELDS

_CELL_KIND = f"""CASE WHEN cell IS NULL THEN 'null' WHEN cell IN {sql.NULL_TOKEN_LIST} THEN 'token'
    WHEN {sql.strip_whitespace("cell")} IN {sql.NULL_TOKEN_LIST} THEN 'blank'
    WHEN {sql.strip_whitespace("cell")} <> cell THEN 'padded' ELSE 'plain' END"""

_RAW_CELLS = """SELECT '@' AS column_name, "@" AS cell FROM posting_export"""
COLUMN_PROFILE = f"""
SELECT column_name,
       {sql.per_name("count(*) FILTER (kind = '@') AS @_cells", ["null", "token", "blank", "padded", "plain"])},
       count(DISTINCT cell) AS distinct_values, max(length(cell))::INTEGER AS max_length
FROM (SELECT unnest({list(EXPORT_COLUMNS)}) AS column_name)
LEFT JOIN (SELECT *, {_CELL_KIND} AS kind FROM ({sql.per_name(_RAW_CELLS, EXPORT_COLUMNS, " UNION ALL ")}))
USING (column_name) GROUP BY column_name
"""

_REQUIRED_CELLS = "SELECT file_id, '@' AS field, raw_@ AS cell FROM posting_export"
MISSING_FIELDS_BY_WEEK = f"""
SELECT date_trunc('week', updated_at)::DATE AS week, field, count(*) AS row_count,
       count(*) FILTER (kind IN ('null', 'token')) AS missing,
       count(*) FILTER (kind = 'blank') AS blank, missing / row_count AS missing_share
FROM (SELECT *, {_CELL_KIND} AS kind FROM ({sql.per_name(_REQUIRED_CELLS, REQUIRED_FIELDS, " UNION ALL ")}))
LEFT JOIN landing_files USING (file_id) GROUP BY 1, 2
"""

NONSTANDARD_LOCATIONS = f"""
SELECT location, shape, count(*) AS row_count, count(DISTINCT job_id) AS postings
FROM (SELECT *, string_split(location, ', ') AS pieces,
             CASE WHEN len(pieces) > 2 THEN 'extra_pieces' WHEN len(pieces) = 1 THEN 'one_piece'
                  WHEN pieces[1] = '' OR pieces[2] = '' THEN 'empty_piece'
                  WHEN contains(pieces[2], '(') THEN 'state_suffix' END AS shape
      FROM {sql.CLEANED_EXPORT})
WHERE shape IS NOT NULL GROUP BY ALL
"""

ARRIVAL_LAGS = f"""
SELECT date_trunc('week', updated_at)::DATE AS week, count(*) AS row_count,
       count(*) FILTER (lag > 168) AS late_rows, quantile_cont(lag, 0.5) AS median_hours,
       quantile_cont(lag, 0.95) AS p95_hours, max(lag) AS max_hours
FROM (SELECT updated_at, (epoch_us(updated_at) - epoch_us("timestamp")) / 3600e6 AS lag
      FROM {sql.TYPED_EXPORT} JOIN landing_files USING (file_id))
WHERE lag IS NOT NULL GROUP BY 1
"""

MISCONVERTED_SALARIES = f"""
SELECT *, CASE WHEN salary <= 0 THEN 'placeholder'
               WHEN list_bool_or([salary <= 1.5 * (quoted * n) AND 1.5 * salary >= quoted * n
                                  FOR n IN [2080, 260, 52, 12, 1]]) THEN 'wrong_period'
               ELSE 'mismatch' END AS kind
FROM (
    SELECT row_id, e.job_id, salary_type, {sql.as_number(sql.strip_whitespace("salary_avg"))} AS quoted, e.salary,
           quoted * CASE salary_type WHEN 'an hour' THEN 2080 WHEN 'a day' THEN 260 WHEN 'a week' THEN 52
                                     WHEN 'a month' THEN 12 WHEN 'a year' THEN 1 END AS expected_salary
    FROM {sql.TYPED_EXPORT} e JOIN posting_export USING (row_id))
WHERE expected_salary > 0 AND (salary > 1.5 * expected_salary OR 1.5 * salary < expected_salary)
"""

REJECT_REASONS = f"""
WITH staged AS {sql.STAGED_EXPORT}, flat AS ({FLAT_DOCUMENTS}),
reached AS (SELECT job_id FROM fact_job UNION SELECT job_id FROM staged
            UNION SELECT job_id FROM flat WHERE {sql.HAS_REQUIRED_FIELDS})
SELECT source, problem, count(*) AS row_count, count(DISTINCT job_id) AS postings,
       count(DISTINCT job_id) FILTER (job_id NOT IN (SELECT * FROM reached)) AS lost_postings
FROM (SELECT 'feed' AS source, 'incomplete' AS problem, job_id FROM flat WHERE NOT ({sql.HAS_REQUIRED_FIELDS})
      UNION ALL SELECT 'export', 'incomplete', job_id FROM {sql.CHECKED_EXPORT} WHERE status = 'rejected'
      UNION ALL SELECT 'export', 'untypable', job_id FROM {sql.EXPORT_TEXT} ANTI JOIN staged USING (stage_id))
GROUP BY source, problem
"""

NEW_POSTINGS_BY_FILE = f"""
SELECT file_id, count(*) AS row_count, count(job_id) FILTER (is_new) AS new_postings,
       new_postings / row_count AS new_share
FROM (SELECT *, row_id = min(row_id) OVER (PARTITION BY job_id)
                AND job_id NOT IN (SELECT job_id FROM fact_job) AS is_new
      FROM {sql.CLEANED_EXPORT})
GROUP BY file_id
"""

FIELD_PROFILE = f"""
SELECT month, field,
       CASE json_type(doc, '/' || field) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null'
            ELSE 'number' END AS json_type,
       count(*) AS postings, count(*) / max(delivered) AS share
FROM (SELECT *, unnest(json_keys(doc)) AS field
      FROM (SELECT doc, date_trunc('month', fetched_at)::DATE AS month,
                   count(*) OVER (PARTITION BY date_trunc('month', fetched_at)) AS delivered
            FROM {sql.POSTINGS}))
GROUP BY 1, 2, 3
"""

POSTING_VERSIONS = f"""
WITH marked AS (
    SELECT *, (title, company_name, location, salary)
              IS DISTINCT FROM lag((title, company_name, location, salary)) OVER in_time AS starts
    FROM {sql.TYPED_EXPORT} WHERE job_id IS NOT NULL AND "timestamp" IS NOT NULL
    WINDOW in_time AS (PARTITION BY job_id ORDER BY "timestamp", row_id)),
numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY job_id ORDER BY "timestamp", row_id) AS number
    FROM marked)
SELECT *, lead(valid_from) OVER (PARTITION BY job_id ORDER BY version) AS valid_to
FROM (SELECT job_id, number::INTEGER AS version, title, company_name, location, salary,
             min("timestamp") AS valid_from, count(*) AS sightings
      FROM numbered GROUP BY ALL)
"""

FILE_VERSION_DIFFS = f"""
WITH overwrites AS (
    SELECT file_id, lag(file_id) OVER (PARTITION BY path ORDER BY updated_at, file_id)
               AS previous_file_id, path
    FROM landing_files QUALIFY previous_file_id IS NOT NULL),
postings AS (
    SELECT DISTINCT ON (file_id, job_id) file_id, job_id, to_json([{sql.ALL_FIELDS}])::VARCHAR AS content
    FROM {sql.CLEANED_EXPORT} WHERE job_id IS NOT NULL ORDER BY row_id),
compared AS (
    SELECT * FROM (SELECT file_id, job_id, content AS newer FROM postings)
    FULL JOIN (SELECT o.file_id, job_id, content AS older
               FROM overwrites o JOIN postings p ON p.file_id = o.previous_file_id)
    USING (file_id, job_id))
SELECT file_id, previous_file_id, path, count(newer) FILTER (older IS NULL) AS added,
       count(older) FILTER (newer IS NULL) AS removed, count(*) FILTER (older <> newer) AS changed,
       count(*) FILTER (older = newer) AS unchanged
FROM overwrites LEFT JOIN compared USING (file_id) GROUP BY ALL
"""

_ID_SOURCES = ["export", "feed", "documents", "facts"]
ID_OVERLAP = f"""
SELECT {sql.per_name("in_@", _ID_SOURCES)}, count(*) AS job_ids
FROM (SELECT {sql.null_if_token(sql.strip_whitespace("job_id"))} AS id,
             {sql.per_name("bool_or(place = '@') AS in_@", _ID_SOURCES)}
      FROM (SELECT raw_job_id AS job_id, 'export' AS place FROM posting_export
            UNION ALL SELECT job_id, 'feed' FROM {sql.POSTINGS}
            UNION ALL SELECT job_id, 'documents' FROM posting_documents
            UNION ALL SELECT job_id, 'facts' FROM fact_job)
      GROUP BY 1)
WHERE id IS NOT NULL GROUP BY ALL
"""

REJECT_OUTCOMES = f"""
SELECT job_id, reject_rows, complete_row_id,
       CASE WHEN job_id IN (SELECT job_id FROM fact_job) THEN 'loaded'
            WHEN complete_row_id IS NOT NULL THEN 'redelivered' ELSE 'open' END AS status
FROM (SELECT job_id, count(*) AS reject_rows FROM posting_rejects
      WHERE job_id NOT IN {sql.NULL_TOKEN_LIST} GROUP BY ALL)
LEFT JOIN (SELECT job_id, min(row_id) AS complete_row_id FROM {sql.CLEANED_EXPORT}
           WHERE {sql.HAS_REQUIRED_FIELDS} GROUP BY ALL) USING (job_id)
"""

_STALE = """SELECT job_id, '@' AS field, f.@ AS loaded_value, e.@ AS latest_value, row_id
    FROM fact_job f JOIN newest e USING (job_id) WHERE e.@ IS NOT NULL AND e.@ IS DISTINCT FROM f.@"""
STALE_FIELDS = f"""
WITH newest AS (SELECT DISTINCT ON (job_id) * FROM {sql.CLEANED_EXPORT} ORDER BY row_id DESC)
{sql.per_name(_STALE, ["title", "description", "schedule_type", "wfh", "skills"], " UNION ALL ")}
"""

_DIFFERS = """if(count(DISTINCT "@") + max(("@" IS NULL)::INTEGER) > 1, '@', NULL)"""
CONFLICTING_IDS = f"""
SELECT job_id, count(*) AS row_count, count(DISTINCT ({sql.ALL_FIELDS})) AS distinct_rows,
       min(stage_id) AS winner_stage_id,
       concat_ws(',', {sql.per_name(_DIFFERS, FIELDS[1:])}) AS differing_fields,
       first(salary ORDER BY stage_id) IS NULL AND count(salary) > 0 AS salary_lost
FROM staged_postings GROUP BY job_id HAVING distinct_rows > 1
"""

ORPHAN_KEYS = f"""
SELECT dimension, id, count(*) AS facts, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM {sql.FACT_KEYS} ANTI JOIN {sql.MEMBERS} USING (dimension, id) GROUP BY ALL
"""

DIMENSION_AUDIT = sql.per_dimension(f"""
SELECT '@' AS dimension, count(*) AS row_count, count(DISTINCT id) AS members,
       (SELECT count(*) FROM (SELECT ~ FROM dim_@ GROUP BY ~ HAVING count(DISTINCT id) > 1))
           AS ambiguous_names,
       (SELECT count(*) FROM (SELECT id FROM dim_@ EXCEPT SELECT @_id FROM fact_job))
           AS unused_members,
       count(DISTINCT id) FILTER (id <> {sql.surrogate_key("~")}) AS foreign_ids
FROM dim_@
""")
