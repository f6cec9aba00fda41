"""DuckDB reference queries used to test the exact reports."""

from starload.postings import rules_sql as sql

_MONTH = """date_trunc('month', "timestamp")::DATE"""

PAY_BY_STATE_AND_BOARD = f"""
SELECT state, via, count(*) AS postings, count(*) FILTER (isfinite(salary)) AS with_salary,
       avg(salary) FILTER (isfinite(salary)) AS avg_salary
FROM {sql.NAMED_FACTS} GROUP BY ALL
"""

TOP_EMPLOYERS = f"""
SELECT state, row_number() OVER (PARTITION BY state ORDER BY postings DESC, company_name)::INTEGER
           AS "rank",
       company_name, postings, postings / sum(postings) OVER (PARTITION BY state) AS share
FROM (SELECT state, company_name, count(*) AS postings FROM {sql.NAMED_FACTS}
      WHERE state IS NOT NULL AND company_name IS NOT NULL GROUP BY ALL)
QUALIFY "rank" <= 10
"""

WEEKLY_VOLUMES = f"""
WITH counts AS (
    SELECT via, date_trunc('week', "timestamp")::DATE AS week, count(*) AS facts
    FROM {sql.NAMED_FACTS} WHERE via IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL),
weeks AS (
    SELECT via, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week
    FROM counts GROUP BY via)
SELECT *, postings - lag(postings) OVER by_week AS change,
       avg(postings) OVER (by_week ROWS 3 PRECEDING) AS avg_4_weeks
FROM (SELECT via, week, coalesce(facts, 0) AS postings FROM weeks LEFT JOIN counts USING (via, week))
WINDOW by_week AS (PARTITION BY via ORDER BY week)
"""

POSTING_CUBE = f"""
SELECT grouping(state, schedule_type, month)::INTEGER AS level, state, schedule_type, month,
       count(*) AS postings, count(DISTINCT company_id) AS employers,
       count(*) FILTER (wfh = 'True') / count(*) AS remote_share,
       avg(salary) FILTER ({sql.HAS_PAY}) AS avg_salary
FROM (SELECT *, {_MONTH} AS month FROM {sql.NAMED_FACTS})
GROUP BY CUBE (state, schedule_type, month) HAVING count(*) > 0
"""

COHORT_RETENTION = f"""
SELECT *, employers / first(employers) OVER (PARTITION BY cohort_month ORDER BY months_since)
           AS retention
FROM (SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
             count(DISTINCT company_name) AS employers, count(*) AS postings
      FROM (SELECT company_name, {_MONTH} AS month,
                   min({_MONTH}) OVER (PARTITION BY company_name) AS cohort_month
            FROM {sql.NAMED_FACTS} WHERE company_name IS NOT NULL AND "timestamp" IS NOT NULL)
      GROUP BY ALL)
"""

_LIST_ITEM_PATTERN = r"""''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*["]"""
_UNESCAPED_ITEM = r"""array_to_string(list_transform(regexp_extract_all(item[2:-2], '(?s)\\.|.'), lambda c:
    CASE c WHEN '\t' THEN chr(9) WHEN '\r' THEN chr(13) WHEN '\n' THEN chr(10) ELSE c[-1] END), '')"""
TAGS_BY_STATE = f"""
WITH facts AS (
    SELECT *, count(*) OVER (PARTITION BY state) AS state_facts,
           regexp_extract(extensions, '(?s)^(?:[^''"]|{_LIST_ITEM_PATTERN})*') AS readable
    FROM {sql.NAMED_FACTS})
SELECT state, tag, count(DISTINCT job_id) AS postings, postings / max(state_facts) AS share
FROM (SELECT *, {_UNESCAPED_ITEM} AS tag
      FROM (SELECT *, unnest(regexp_extract_all(readable, '(?s){_LIST_ITEM_PATTERN}')) AS item FROM facts))
WHERE tag <> '' AND tag IS DISTINCT FROM posted_at GROUP BY state, tag
"""

SHARED_VACANCIES = f"""
WITH carried AS (
    SELECT *, count(*) OVER (PARTITION BY via) AS vacancies
    FROM (SELECT DISTINCT company_id, title, city_id, state_id, via FROM {sql.NAMED_FACTS})
    WHERE COLUMNS(*) IS NOT NULL)
SELECT *, shared / (vacancies_a + vacancies_b - shared) AS jaccard
FROM (SELECT a.via AS via_a, b.via AS via_b, count(*) AS shared, a.vacancies AS vacancies_a,
             b.vacancies AS vacancies_b
      FROM carried a JOIN carried b USING (company_id, title, city_id, state_id)
      WHERE a.via < b.via GROUP BY ALL)
"""

PAY_BANDS = f"""
SELECT {sql.lowercase("title")} AS title, wfh IS NOT DISTINCT FROM 'True' AS remote,
       count(*) AS postings, quantile_cont(salary, 0.1) AS p10, quantile_cont(salary, 0.5) AS median,
       quantile_cont(salary, 0.9) AS p90
FROM fact_job WHERE title IS NOT NULL AND {sql.HAS_PAY} GROUP BY 1, 2
"""

SALARY_VERDICTS = f"""
WITH paid AS (
    SELECT job_id, {sql.lowercase("title")} AS title, salary FROM fact_job
    WHERE title IS NOT NULL AND isfinite(salary))
SELECT job_id, title, salary, median_salary,
       CASE WHEN median_salary IS NULL THEN 'unknown' WHEN salary > 3 * median_salary THEN 'high'
            WHEN 3 * salary < median_salary THEN 'low' ELSE 'usual' END AS verdict
FROM paid LEFT JOIN (SELECT title, median(salary) AS median_salary FROM paid WHERE salary > 0
                     GROUP BY title HAVING count(*) >= 5) USING (title)
"""

SKILL_DEMAND = f"""
SELECT month, skill, count(*) AS postings, count(*) / max(listed) AS share,
       avg(salary) FILTER ({sql.HAS_PAY}) AS avg_salary
FROM (SELECT *, unnest({sql.SKILLS}) AS skill
      FROM (SELECT *, {_MONTH} AS month, count(*) OVER (PARTITION BY {_MONTH}) AS listed
            FROM fact_job WHERE "timestamp" IS NOT NULL AND skills IS NOT NULL))
GROUP BY month, skill
"""

SKILL_LIFTS = f"""
WITH asked AS (
    SELECT *, count(*) OVER (PARTITION BY skill) AS alone
    FROM (SELECT job_id, unnest({sql.SKILLS}) AS skill FROM fact_job))
SELECT *, postings * (SELECT count(DISTINCT job_id) FROM asked) / (postings_a * postings_b) AS lift
FROM (SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings, a.alone AS postings_a,
             b.alone AS postings_b
      FROM asked a JOIN asked b USING (job_id) WHERE a.skill < b.skill GROUP BY ALL)
"""

LIFETIMES = f"""
SELECT job_id, min(seen) AS first_seen, max(seen) AS last_seen,
       count(*) FILTER (source = 'export') AS export_sightings,
       count(*) FILTER (source = 'feed') AS feed_sightings,
       count(DISTINCT seen::DATE)::INTEGER AS days_seen,
       (max(seen)::DATE - min(seen)::DATE + 1)::INTEGER AS span_days
FROM {sql.OBSERVATIONS} GROUP BY job_id
"""

_DATE_RANGES = f"""(
    SELECT source, min(seen)::DATE AS first_day, max(seen)::DATE AS last_day
    FROM {sql.OBSERVATIONS} GROUP BY source, job_id)"""
DAILY_STOCK = f"""
SELECT source, day, count(*) FILTER (day = first_day) AS opened,
       count(*) FILTER (day = last_day) AS closed, count(*) AS open_postings
FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
      FROM {_DATE_RANGES}) GROUP BY ALL
UNION ALL
SELECT source, day, 0, 0, 0
FROM (SELECT source, unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY))::DATE AS day
      FROM {_DATE_RANGES} GROUP BY source) d
WHERE NOT EXISTS (SELECT * FROM {_DATE_RANGES} s
                  WHERE s.source = d.source AND day BETWEEN first_day AND last_day)
"""

_AGE_PATTERN = r"'^(\d{1,4}) (minute|hour|day|week|month)s? ago$'"
POSTING_TIMES = f"""
SELECT job_id, min(estimate) AS posted_time, max(estimate) AS latest_estimate,
       count(*) AS sightings, count(estimate) AS estimates
FROM (SELECT job_id, "timestamp" - to_minutes(
                 try_cast(regexp_extract(lower(posted_at), {_AGE_PATTERN}, 1) AS BIGINT)
                 * CASE regexp_extract(lower(posted_at), {_AGE_PATTERN}, 2) WHEN 'minute' THEN 1
                        WHEN 'hour' THEN 60 WHEN 'day' THEN 1440 WHEN 'week' THEN 10080
                        WHEN 'month' THEN 43200 END) AS estimate
      FROM {sql.TYPED_EXPORT})
WHERE job_id IS NOT NULL GROUP BY job_id
"""

_VIA_WITHOUT_PREFIX = r"regexp_replace(via, '^via[ \t\n\x0b\f\r]+', '')"
BOARD_KEY_CHANGES = f"""
SELECT {sql.surrogate_key("old_name")} AS old_id, {sql.surrogate_key("new_name")} AS new_id, *
FROM (SELECT {sql.null_if_token(sql.lowercase("replace(via, 'via', '')"))} AS old_name,
             {sql.null_if_token(sql.lowercase(_VIA_WITHOUT_PREFIX))} AS new_name, count(*) AS staged_rows
      FROM staged_postings WHERE via IS NOT NULL GROUP BY ALL)
"""
