"""DuckDB reference queries that give the expected results of the repair jobs in tests."""

from starload.postings import rules_sql as sql
from starload.postings.schema import REQUIRED_FIELDS

RECOVERED_MEMBERS = f"""
WITH cleaned AS {sql.cleaned("staged_postings")},
candidates AS (
    SELECT DISTINCT dimension, {sql.surrogate_key("name")} AS id, name
    FROM ({sql.per_dimension("SELECT '@' AS dimension, ~ AS name FROM cleaned")}))
SELECT dimension, id, name, count(*) AS facts
FROM {sql.FACT_KEYS} JOIN candidates USING (dimension, id)
ANTI JOIN {sql.MEMBERS} USING (dimension, id) GROUP BY ALL
"""

_SURVIVOR = """coalesce((SELECT min(other.id) FROM dim_@ own, dim_@ other
    WHERE own.id = f.@_id AND other.~ IS NOT DISTINCT FROM own.~), f.@_id) AS new_@"""
REPOINTED_FACTS = f"""
SELECT * FROM (
    SELECT job_id, {sql.per_dimension("new_@ AS @_id", ", ")},
           {sql.per_dimension("(new_@ IS DISTINCT FROM f.@_id)::INTEGER", " + ")} AS keys_changed
    FROM (SELECT *, {sql.per_dimension(_SURVIVOR, ", ")} FROM fact_job f) f)
WHERE keys_changed > 0
"""

DEDUPLICATED_REJECTS = f"""
SELECT {sql.ALL_FIELDS}, concat_ws(',', {sql.per_name("if(@ IS NULL, '@', NULL)", REQUIRED_FIELDS)}) AS missing,
       count(*) AS copies
FROM posting_rejects GROUP BY ALL
"""

FILLED_FACTS = f"""
WITH e AS {sql.TYPED_EXPORT},
pay AS (SELECT DISTINCT ON (job_id) * FROM e WHERE salary IS NOT NULL ORDER BY row_id DESC),
tags AS (SELECT DISTINCT ON (job_id) * FROM e WHERE skills IS NOT NULL ORDER BY row_id DESC)
SELECT * FROM (
    SELECT job_id, f.salary IS NULL AND pay.salary IS NOT NULL AS pay_filled,
           f.skills IS NULL AND tags.skills IS NOT NULL AS skills_filled,
           if(pay_filled, {sql.pay_period("pay.salary_type")}, f.salary_type) AS salary_type,
           coalesce(f.salary, pay.salary) AS salary, coalesce(f.skills, tags.skills) AS skills
    FROM fact_job f LEFT JOIN pay USING (job_id) LEFT JOIN tags USING (job_id))
WHERE pay_filled OR skills_filled
"""
