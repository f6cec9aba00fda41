"""DuckDB reference queries that give the expected test results for end-to-end loads and downstream exports."""

from starload.plans.stages_sql import NEW_FACTS, NEW_MEMBERS, staged
from starload.postings import rules_sql as sql
from starload.postings.schema import DETAIL_FIELDS, TEXT_FIELDS

_STAGED_ORDER = "stage_id NULLS FIRST, source_ref"
_UPSERTED_DOCUMENTS = f"""(
    WITH history AS (
        SELECT *, row_number() OVER (ORDER BY response_id NULLS FIRST, pos) AS turn
        FROM (SELECT job_id, seen_at, try_cast(doc AS JSON) AS doc FROM posting_documents
              UNION ALL BY NAME
              SELECT * RENAME (fetched_at AS seen_at) FROM {sql.POSTINGS} WHERE job_id IS NOT NULL)),
    latest AS (
        SELECT job_id, name, arg_max(json_extract(doc, '/' || name), turn) AS value
        FROM (SELECT *, unnest(json_keys(doc)) AS name FROM history) GROUP BY ALL)
    SELECT * FROM (SELECT job_id, arg_max(seen_at, turn) AS seen_at FROM history GROUP BY ALL)
    LEFT JOIN (SELECT job_id, json_group_object(name, value) AS doc FROM latest GROUP BY job_id)
    USING (job_id))"""

CHANGED_FILES = f"""
SELECT path, file_id, updated_at, size_bytes, count(*) OVER (PARTITION BY path) AS versions,
       min(updated_at) OVER (PARTITION BY path) > TIMESTAMP '2024-04-01' AS is_new
FROM landing_files WHERE {sql.WATCHED}
QUALIFY row_number() OVER (PARTITION BY path ORDER BY updated_at DESC, file_id DESC) = 1
    AND updated_at > TIMESTAMP '2024-04-01'
"""

FACTS_AFTER_DAILY_LOAD = f"""
SELECT *, false AS is_new FROM fact_job
UNION ALL {sql.new_facts(staged(_UPSERTED_DOCUMENTS), _STAGED_ORDER, ", true")}
"""

_STAGED_CHANGES = staged(
    _UPSERTED_DOCUMENTS, "file_id IN (SELECT file_id FROM changed)"
)
FACTS_OF_CHANGED_FILES = f"""
WITH changed AS ({CHANGED_FILES})
{sql.new_facts(_STAGED_CHANGES, _STAGED_ORDER, ", source, file_id")}
WHERE EXISTS (SELECT * FROM changed)
"""

INITIAL_STAR = f"""
SELECT job_id, {sql.per_dimension(sql.surrogate_key("~") + " AS @_id", ", ")}, {sql.per_name('"@"', DETAIL_FIELDS)},
       company_name, via, city, state
FROM {sql.cleaned(sql.STAGED_EXPORT)}
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY stage_id) = 1
"""

_NEW_NAMES = (
    "SELECT 'new_@', count(*) FROM (SELECT ~ FROM unseen EXCEPT SELECT ~ FROM dim_@)"
)
STAGE_COUNTS = f"""
WITH upserted AS {_UPSERTED_DOCUMENTS}, staged AS {staged("upserted")},
checked AS {sql.CHECKED_EXPORT}, unique_rows AS (SELECT DISTINCT {sql.ALL_FIELDS} FROM staged),
unseen AS {sql.unseen("unique_rows")}
SELECT 'export_read' AS stage, count(*) AS row_count FROM posting_export
UNION ALL SELECT 'export_valid', count(*) FROM checked WHERE status = 'valid'
UNION ALL SELECT 'export_rejected', count(*) FROM checked WHERE status = 'rejected'
UNION ALL SELECT 'feed_postings', count(*) FROM {sql.POSTINGS}
UNION ALL SELECT 'documents', count(*) FROM upserted
UNION ALL SELECT 'staged', count(*) FROM staged
UNION ALL SELECT 'cleaned', count(*) FROM unique_rows
UNION ALL SELECT 'unseen', count(*) FROM unseen
UNION ALL {sql.per_dimension(_NEW_NAMES)}
UNION ALL SELECT 'new_facts', count(DISTINCT job_id) FROM unseen
"""

_DIMENSION_GROWTH = """SELECT 'dim_@' AS table_name, (SELECT count(*) FROM dim_@) AS rows_before,
    (SELECT count(*) FROM new_members WHERE dimension = '@') AS gain"""
RESTART_COUNTS = f"""
WITH new_members AS ({NEW_MEMBERS})
SELECT table_name, rows_before,
       rows_before + if(table_name IN ('dim_company', 'dim_via'), gain, 0) AS rows_at_stop,
       rows_before + gain AS rows_after, rows_before + gain AS rows_after_rerun
FROM ({sql.per_dimension(_DIMENSION_GROWTH)} UNION ALL
      SELECT 'fact_job', (SELECT count(*) FROM fact_job), (SELECT count(*) FROM ({NEW_FACTS})))
"""

WIDE_POSTINGS = f"""
SELECT job_id, company_name, via, city, state, {sql.per_name('"@"', DETAIL_FIELDS)},
       date_trunc('month', "timestamp")::DATE AS month
FROM {sql.NAMED_FACTS}
"""

STAGED_THROUGH_CSV = f"""
SELECT * REPLACE ({sql.per_name("nullif(@, '') AS @", TEXT_FIELDS)}) FROM staged_postings
"""
