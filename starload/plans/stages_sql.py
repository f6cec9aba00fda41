"""DuckDB reference queries that give the expected results of each load stage in tests."""

from starload.postings import rules_sql as sql
from starload.postings.feed import MAIN_FIELDS
from starload.postings.schema import TEXT_FIELDS

_MAIN = sql.json_string("doc", "$.@")
_DETECTED = sql.json_string("doc", "$.detected_extensions.@")
_EXTENSIONS = f"""CASE WHEN json_type(doc, '$.extensions') = 'ARRAY' THEN
    list_transform(json_extract(doc, '$.extensions[*]'), lambda x: {sql.json_string("x", "$")}) END"""
_ESCAPED = r"replace(replace(replace(replace(x, '\', '\\'), chr(9), '\t'), chr(13), '\r'), chr(10), '\n')"
_QUOTED = rf"""CASE WHEN x IS NULL THEN 'None'
    WHEN contains(x, '''') AND NOT contains(x, '"') THEN '"' || {_ESCAPED} || '"'
    ELSE '''' || replace({_ESCAPED}, '''', '\''') || '''' END"""


def flatten_documents(documents: str) -> str:
    """Return SQL that flattens a documents relation into posting rows."""
    return f"""
    SELECT job_id AS doc_key, {sql.null_if_token(sql.strip_whitespace("job_id"))} AS job_id,
           {sql.per_name(sql.null_if_token(sql.strip_whitespace(_MAIN)) + " AS @", MAIN_FIELDS)},
           '[' || array_to_string(list_transform({_EXTENSIONS}, lambda x: {_QUOTED}), ', ') || ']'
               AS extensions,
           {sql.per_name(sql.null_if_token(_DETECTED) + " AS @", ["posted_at", "schedule_type"])},
           NULL::VARCHAR AS wfh, seen_at AS "timestamp", NULL::VARCHAR AS salary_type,
           NULL::DOUBLE AS salary, NULL::VARCHAR AS skills
    FROM (SELECT * REPLACE (try_cast(doc AS JSON) AS doc) FROM {documents})"""


def staged(documents: str, export_filter: str = "true") -> str:
    """Return SQL that builds the staging table from `documents` and the export rows matching `export_filter`."""
    return f"""(
    SELECT 'feed' AS source, doc_key AS source_ref, {sql.ALL_FIELDS}
    FROM ({flatten_documents(documents)}) WHERE {sql.HAS_REQUIRED_FIELDS}
    UNION ALL BY NAME SELECT * FROM {sql.STAGED_EXPORT} WHERE {export_filter})"""


VALIDATED_EXPORT = f"SELECT row_id, status, {sql.ALL_FIELDS} FROM {sql.CHECKED_EXPORT}"

DESCRIBED_RESPONSES = """
SELECT response_id, fetched_at,
       CASE WHEN json_type(parsed, '$.jobs_results') = 'ARRAY' THEN 'ok'
            WHEN json_type(parsed) = 'OBJECT' THEN 'no_results' ELSE 'malformed' END AS status,
       coalesce(json_array_length(parsed, '$.jobs_results'), 0)::INTEGER AS result_count, body
FROM (SELECT *, try_cast(body AS JSON) AS parsed FROM search_responses)
"""

DELIVERED_POSTINGS = f"""
SELECT response_id, pos, fetched_at, job_id, {sql.per_name(_MAIN + " AS @", MAIN_FIELDS)},
       {_EXTENSIONS} AS extensions, {sql.per_name(_DETECTED + " AS @", ["posted_at", "schedule_type"])}
FROM {sql.POSTINGS}
"""

FLAT_DOCUMENTS = flatten_documents("posting_documents")

STAGED_TEXT = f"""
SELECT 'feed' AS source, doc_key AS source_ref, * EXCLUDE (doc_key) REPLACE (
       strftime("timestamp", '%Y-%m-%d %H:%M:%S.%f') AS "timestamp", NULL::VARCHAR AS salary)
FROM ({FLAT_DOCUMENTS}) WHERE {sql.HAS_REQUIRED_FIELDS}
UNION ALL SELECT source, source_ref, {sql.ALL_FIELDS} FROM {sql.EXPORT_TEXT}
"""

STAGED_TABLE = (
    f"SELECT source, source_ref, {sql.ALL_FIELDS} FROM {staged('posting_documents')}"
)

REJECTS_AFTER_APPEND = f"""
SELECT * FROM posting_rejects
UNION ALL (SELECT {sql.ALL_FIELDS} FROM {sql.CHECKED_EXPORT} WHERE status = 'rejected'
           EXCEPT ALL SELECT * FROM posting_rejects)
"""

CLEANED_ROWS = "SELECT * FROM " + sql.cleaned(f"""(
    SELECT min(stage_id) AS stage_id, {sql.per_name(sql.null_if_token("@") + " AS @", TEXT_FIELDS)},
           "timestamp", salary
    FROM staged_postings GROUP BY ALL)""")

NEW_MEMBERS = f"""
WITH unseen AS {sql.unseen("staged_postings")}
SELECT dimension, {sql.surrogate_key("name")} AS id, name
FROM (({sql.per_dimension("SELECT '@' AS dimension, ~ AS name FROM unseen")})
      EXCEPT SELECT dimension, name FROM {sql.MEMBERS})
"""

NEW_FACTS = sql.new_facts("staged_postings")

COMPANY_KEYS = f"""
SELECT row_id, e.company_name, coalesce(id, {sql.surrogate_key("e.company_name")}) AS company_id,
       id IS NULL AS is_new
FROM (SELECT row_id, {sql.null_if_token(sql.lowercase("company_name"))} AS company_name
      FROM {sql.CLEANED_EXPORT}) e
LEFT JOIN (SELECT company_name, min(id) AS id FROM dim_company GROUP BY ALL) d
       ON d.company_name IS NOT DISTINCT FROM e.company_name
"""

FILE_VALIDATION_RESULTS = f"""
WITH valid AS (
    SELECT stage_id AS row_id, job_id IS NULL AS bad_id, {sql.BAD_TIMESTAMP} AS bad_timestamp,
           {sql.BAD_SALARY} AS bad_salary
    FROM {sql.EXPORT_TEXT})
SELECT file_id, count(*) AS row_count, count(bad_id) AS valid_rows,
       count(*) FILTER (bad_id) AS bad_ids, count(*) FILTER (bad_timestamp) AS bad_timestamps,
       count(*) FILTER (bad_salary) AS bad_salaries,
       min(row_id) FILTER (bad_id OR bad_timestamp OR bad_salary) AS first_bad_row_id,
       first_bad_row_id IS NULL AS accepted
FROM posting_export LEFT JOIN valid USING (row_id) GROUP BY file_id
"""
