"""The posting rules expressed as DuckDB SQL fragments.

Each `*_sql` module is a plain SQL reference implementation of the corresponding jobs. The jobs do not
use these queries; the tests run them against the same tables and compare the results.
"""

from starload.functions.text import NULL_TOKENS
from starload.postings.schema import (
    DETAIL_FIELDS,
    DIMENSIONS,
    FIELDS,
    REQUIRED_FIELDS,
    TEXT_FIELDS,
)

_WHITESPACE_PATTERN = r"[\s\p{Z}\x0b\x1c-\x1f\x85]+"
NULL_TOKEN_LIST = "(" + ", ".join(f"'{token}'" for token in NULL_TOKENS) + ")"
WATCHED = "starts_with(path, 'exports/postings') AND ends_with(path, '.csv')"
HAS_PAY = "isfinite(salary) AND salary > 0"
SKILLS = "list_distinct(list_filter(regexp_extract_all(skills, '''([^'']*)''', 1), lambda s: s <> ''))"


def per_name(template: str, names, separator: str = ", ") -> str:
    """Render the template for each name, replacing `@` with the name."""
    return separator.join(template.replace("@", name) for name in names)


def per_dimension(template: str, separator: str = " UNION ALL ") -> str:
    """Render the template for each dimension, replacing `@` with its name and `~` with its attribute column."""
    return separator.join(
        template.replace("@", d.name).replace("~", d.attribute) for d in DIMENSIONS
    )


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def null_if_token(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN {NULL_TOKEN_LIST} THEN {expr} END"


def lowercase(expr: str) -> str:
    """Build SQL for full Unicode lowercasing. DuckDB's `lower` does not handle dotted I or final sigma."""
    return rf"lower(regexp_replace(replace({expr}, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def as_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' "
        f"THEN try_cast({expr} AS TIMESTAMP) END"
    )


def as_number(expr: str) -> str:
    number = f"try_cast({expr} AS DOUBLE)"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({number}) THEN {number} END"


def surrogate_key(natural_key: str) -> str:
    digest = f"sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce({natural_key}, 'nan')))"
    variant = f"translate({digest}[17], '0123456789abcdef', '89ab89ab89ab89ab')"
    return f"({digest}[1:12] || '5' || {digest}[14:16] || {variant} || {digest}[18:32])::UUID::VARCHAR"


def pay_period(expr: str) -> str:
    return (
        f"CASE {expr} WHEN 'a year' THEN 'yearly' WHEN 'an hour' THEN 'hourly' "
        f"WHEN 'a month' THEN 'monthly' ELSE {expr} END"
    )


def json_string(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN ({document} ->> '{path}') END"


ALL_FIELDS = per_name('"@"', FIELDS)
HAS_REQUIRED_FIELDS = per_name("@ IS NOT NULL", REQUIRED_FIELDS, " AND ")
TYPED_COLUMNS = f"""* REPLACE ({as_timestamp('"timestamp"')} AS "timestamp", {as_number("salary")} AS salary)"""
BAD_TIMESTAMP = (
    f"""("timestamp" IS NOT NULL AND {as_timestamp('"timestamp"')} IS NULL)"""
)
BAD_SALARY = f"(salary IS NOT NULL AND {as_number('salary')} IS NULL)"

CLEANED_EXPORT = f"""(
    SELECT row_id, file_id, {per_name(null_if_token('"@"') + ' AS "@"', FIELDS)}
    FROM (SELECT row_id, file_id, {per_name(strip_whitespace("raw_@") + ' AS "@"', FIELDS)} FROM posting_export))"""
TYPED_EXPORT = f"(SELECT {TYPED_COLUMNS} FROM {CLEANED_EXPORT})"
CHECKED_EXPORT = f"""(
    SELECT CASE WHEN {HAS_REQUIRED_FIELDS} THEN 'valid' ELSE 'rejected' END AS status, *
    FROM (SELECT row_id, file_id, {per_name(strip_whitespace(null_if_token("raw_@")) + ' AS "@"', FIELDS)}
          FROM posting_export))"""
EXPORT_TEXT = f"""(
    SELECT 'export' AS source, row_id::VARCHAR AS source_ref, file_id, row_id AS stage_id,
           {per_name(null_if_token('"@"') + ' AS "@"', FIELDS)}
    FROM {CHECKED_EXPORT} WHERE status = 'valid')"""
STAGED_EXPORT = f"""(
    SELECT {TYPED_COLUMNS} FROM {EXPORT_TEXT}
    WHERE job_id IS NOT NULL AND NOT {BAD_TIMESTAMP} AND NOT {BAD_SALARY})"""

POSTINGS = f"""(
    SELECT *, {json_string("doc", "$.job_id")} AS job_id
    FROM (SELECT response_id, fetched_at, unnest(results) AS doc,
                 (generate_subscripts(results, 1) - 1)::INTEGER AS pos
          FROM (SELECT *, json_extract(try_cast(body AS JSON), '$.jobs_results[*]') AS results
                FROM search_responses))
    WHERE json_type(doc) = 'OBJECT')"""
OBSERVATIONS = f"""(
    SELECT * FROM (SELECT job_id, "timestamp" AS seen, 'export' AS source FROM {TYPED_EXPORT}
                   UNION ALL SELECT {null_if_token(strip_whitespace("job_id"))}, fetched_at, 'feed' FROM {POSTINGS})
    WHERE job_id IS NOT NULL AND seen IS NOT NULL)"""

MEMBERS = f"""({per_dimension("SELECT '@' AS dimension, id, ~ AS name FROM dim_@")})"""
FACT_KEYS = f"""({per_dimension('''SELECT '@' AS dimension, @_id AS id, "timestamp" FROM fact_job''')})"""
NAMED_FACTS = f"""(
    SELECT f.*, {per_dimension("(SELECT min(~) FROM dim_@ d WHERE d.id = f.@_id) AS ~", ", ")}
    FROM fact_job f)"""


def cleaned(staged_relation: str) -> str:
    """Build a subquery that normalises each row of a staged relation."""
    city = "regexp_replace(string_split(location, ', ')[1], '(United States).*', '\\1', 'g')"
    return f"""(
    SELECT * EXCLUDE (location, company_name, via) REPLACE ({pay_period("salary_type")} AS salary_type),
           {null_if_token(lowercase("company_name"))} AS company_name,
           {null_if_token(lowercase("replace(via, 'via', '')"))} AS via,
           {null_if_token(lowercase(f"coalesce({city}, 'anywhere')"))} AS city,
           {null_if_token(lowercase("coalesce(string_split(location, ', ')[2], 'anywhere')"))} AS state
    FROM (SELECT * REPLACE ({per_name(null_if_token("@") + " AS @", TEXT_FIELDS)}) FROM {staged_relation}))"""


def unseen(staged_relation: str) -> str:
    """Build a subquery for the cleaned rows whose `job_id` is not yet in the fact table."""
    return f"(SELECT * FROM {cleaned(staged_relation)} ANTI JOIN fact_job USING (job_id) WHERE job_id IS NOT NULL)"


def new_facts(
    staged_relation: str, order_by: str = "stage_id", extra_columns: str = ""
) -> str:
    """Build a query for the facts appended by loading a staged relation, plus any `extra_columns` from it."""
    existing_key = "(SELECT min(id) FROM dim_@ d WHERE d.~ IS NOT DISTINCT FROM u.~)"
    return f"""
    SELECT job_id, {per_dimension(f"coalesce({existing_key}, {surrogate_key('u.~')}) AS @_id", ", ")},
           {per_name('"@"', DETAIL_FIELDS)} {extra_columns}
    FROM (SELECT * FROM {unseen(staged_relation)}
          QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY {order_by}) = 1) u"""
