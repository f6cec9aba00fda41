"""DuckDB reference queries for the tests, giving the streams' expected output after all input is processed."""

from starload.postings import rules_sql as sql

FACTS_FROM_EXPORT = sql.new_facts(sql.STAGED_EXPORT)

FILE_TRIGGERS = f"""
SELECT *, if(previous_updated_at IS NULL, 'created', 'updated') AS kind
FROM (SELECT file_id, path, updated_at,
             max(updated_at) OVER (PARTITION BY path ORDER BY file_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 AS previous_updated_at
      FROM landing_files WHERE {sql.WATCHED})
WHERE previous_updated_at IS NULL OR updated_at > previous_updated_at
"""

BOARD_COUNTS = f"""
SELECT "timestamp"::DATE AS day, {sql.lowercase("replace(via, 'via', '')")} AS board,
       count(DISTINCT job_id) AS postings
FROM {sql.TYPED_EXPORT}
WHERE job_id IS NOT NULL AND via IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
"""

LISTING_SPELLS = f"""
WITH gaps AS (
    SELECT job_id, "timestamp" AS seen,
           epoch_us("timestamp") - epoch_us(lag("timestamp") OVER in_time) > 48 * 3600e6 AS after_gap
    FROM {sql.TYPED_EXPORT} WHERE job_id IS NOT NULL AND "timestamp" IS NOT NULL
    WINDOW in_time AS (PARTITION BY job_id ORDER BY "timestamp"))
SELECT job_id, min(seen) AS spell_start, max(seen) AS spell_end, count(*) AS sightings
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY job_id ORDER BY seen) AS spell
      FROM gaps)
GROUP BY job_id, spell
"""

SOURCE_MATCHES = f"""
SELECT *, CASE WHEN export_first < feed_first THEN 'export'
               WHEN feed_first < export_first THEN 'feed' ELSE 'tie' END AS leader,
       abs(epoch_us(export_first) - epoch_us(feed_first)) / 3600e6 AS lead_hours
FROM (SELECT job_id, min(seen) FILTER (source = 'export') AS export_first,
             min(seen) FILTER (source = 'feed') AS feed_first
      FROM {sql.OBSERVATIONS} GROUP BY job_id)
WHERE export_first IS NOT NULL AND feed_first IS NOT NULL
"""
