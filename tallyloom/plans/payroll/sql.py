"""DuckDB SQL equivalents of the payroll jobs."""

RATE_STEPS = r"""
elements AS (
    SELECT id AS project_id, reviewed_at, generate_subscripts(listed, 1) AS position, unnest(listed) AS element
    FROM (SELECT *, json_extract(try_cast(rate_changes AS JSON), '$[*]') AS listed FROM projects)
    WHERE reviewed_at IS NOT NULL
),
accepted AS (
    SELECT *, lower(element ->> 'employee_id') AS id, try_cast(element ->> 'rate_change' AS INT) AS percent
    FROM elements
    QUALIFY bool_and(coalesce(
        json_type(element, '$.employee_id') = 'VARCHAR' AND percent IS NOT NULL
        AND regexp_full_match(element ->> 'rate_change', '[+-]?\d+'), false)) OVER (PARTITION BY project_id)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY reviewed_at, project_id, position) AS n FROM accepted
),
steps(id, n, reviewed_at, before, rate) AS (
    SELECT id, 0::BIGINT, NULL::TIMESTAMP, NULL::BIGINT, rate::BIGINT FROM employees
    UNION ALL
    SELECT s.id, c.n, c.reviewed_at, s.rate,
           IF(s.rate IS NULL, NULL, greatest(500, round(s.rate * (100 + c.percent) * 0.01)))::BIGINT
    FROM steps s JOIN numbered c ON c.id = s.id AND c.n = s.n + 1
),
final_rates AS (SELECT DISTINCT ON (id) id, rate, n FROM steps ORDER BY n DESC),
history AS (
    SELECT id AS employee_id, (row_number() OVER (PARTITION BY id ORDER BY n) - 1)::INT AS step, rate,
           reviewed_at::DATE AS from_date
    FROM steps WHERE rate IS DISTINCT FROM before
)"""

VALIDATED_ENTRIES = """
judged AS (
    SELECT employee_id, project_id, work_date, work_hours, logged_at,
           CASE WHEN p.is_active = false THEN 'project_closed'
                WHEN e.id IS NULL THEN 'unknown_employee'
                WHEN work_hours < 1 OR work_hours > 24 THEN 'bad_hours'
                WHEN p.id IS NULL THEN 'unknown_project'
                WHEN work_date IS NULL OR work_hours IS NULL THEN 'incomplete'
                ELSE 'accepted' END AS outcome,
           IF(outcome = 'accepted',
              work_hours > 16 OR work_date NOT BETWEEN logged_at::DATE - 7 AND logged_at::DATE, NULL)
               AS required_review
    FROM work_logs LEFT JOIN projects p ON p.id = project_id LEFT JOIN employees e ON e.id = employee_id
    WHERE is_paid IS NULL
)"""

CLOSURES_FROM_POSTED_LOGS = """
effort AS (
    SELECT project_id AS id, sum(work_hours) AS hours, count(DISTINCT employee_id) AS heads, max(work_date) AS last_day
    FROM posted WHERE project_id IS NOT NULL GROUP BY 1
),
verdicts AS (
    SELECT id AS project_id, last_day,
           CASE WHEN p.id IS NULL THEN 'unknown' WHEN is_active = false THEN 'not_active' ELSE 'closed' END AS outcome,
           IF(outcome = 'closed', floor(0.75::DOUBLE * (estimated_time - hours) / nullif(heads, 0)), NULL) AS share
    FROM projects p FULL JOIN effort USING (id)
),
closures AS (
    SELECT v.project_id, c.employee_id, outcome, IF(share >= 1, least(share, 16), NULL)::INT AS bonus_hours,
           IF(share >= 1, last_day, NULL) AS work_date
    FROM verdicts v LEFT JOIN (SELECT DISTINCT project_id, employee_id FROM posted WHERE employee_id IS NOT NULL) c
        ON c.project_id = IF(share >= 1, v.project_id, NULL)
)"""

SALARY = "(rate * IF(worked_hours > 160, 1.25 * worked_hours - 40, worked_hours))::DECIMAL(24, 2)"

UPDATED_RATES = f"""
WITH RECURSIVE {RATE_STEPS}
SELECT id AS employee_id, e.rate AS old_rate, f.rate AS new_rate, n AS changes
FROM employees e JOIN final_rates f USING (id)
"""

INITIAL_RATES = """
SELECT id AS employee_id, 0 AS step, rate::BIGINT AS rate, DATE '2020-12-26' AS from_date
FROM employees WHERE rate IS NOT NULL
"""

RATE_HISTORY = f"""
WITH RECURSIVE {RATE_STEPS} SELECT * REPLACE (coalesce(from_date, DATE '2020-12-26') AS from_date) FROM history
"""

PROJECT_COSTS = f"""
WITH RECURSIVE {RATE_STEPS},
priced AS (
    SELECT project_id, work_hours, (
        SELECT arg_max(rate, step) FROM history h
        WHERE h.employee_id = l.employee_id AND (step = 0 OR from_date <= l.work_date)
    ) AS rate
    FROM work_logs l
    WHERE is_paid IS NOT NULL AND project_id IS NOT NULL AND work_date IS NOT NULL AND work_hours IS NOT NULL
)
SELECT project_id, sum(work_hours)::BIGINT AS hours, sum(work_hours * rate)::BIGINT AS cost
FROM priced WHERE rate IS NOT NULL GROUP BY 1
"""

INDEXED_RATES = """
SELECT id AS employee_id, rate AS old_rate, round(rate * IF(below_mean, 1.07, 1.05))::BIGINT AS new_rate, below_mean
FROM (SELECT *, rate * count(rate) OVER () < sum(rate) OVER () AS below_mean FROM employees)
"""

PROJECTED_RATES = """
WITH RECURSIVE years(id, old_rate, rate, times_below, n) AS (
    SELECT id, rate, rate::BIGINT, 0, 0 FROM employees
    UNION ALL
    SELECT id, old_rate, round(rate * IF(below, 1.07, 1.05))::BIGINT, times_below + IF(below, 1, 0), n + 1
    FROM (SELECT *, rate * count(rate) OVER () < sum(rate) OVER () AS below FROM years) WHERE n < 10
)
SELECT id AS employee_id, old_rate, rate AS new_rate, times_below AS rounds_below FROM years WHERE n = 10
"""

ENTRY_OUTCOMES = f"WITH {VALIDATED_ENTRIES} SELECT * FROM judged"

PROJECT_CLOSURES = f"""
WITH posted AS (SELECT * FROM work_logs WHERE is_paid IS NOT NULL), {CLOSURES_FROM_POSTED_LOGS} SELECT * FROM closures
"""

MONTH_END_PAY = f"""
WITH RECURSIVE {RATE_STEPS}, {VALIDATED_ENTRIES},
posted AS (
    SELECT * FROM work_logs WHERE is_paid IS NOT NULL
    UNION ALL BY NAME SELECT * EXCLUDE (outcome), false AS is_paid FROM judged WHERE outcome = 'accepted'
),
{CLOSURES_FROM_POSTED_LOGS},
payable AS (
    SELECT employee_id, work_date, work_hours, 0 AS bonus FROM posted WHERE is_paid = false AND required_review = false
    UNION ALL SELECT employee_id, work_date, bonus_hours, bonus_hours FROM closures
),
december AS (
    SELECT employee_id, sum(work_hours)::BIGINT AS worked_hours, sum(bonus)::BIGINT AS bonus_hours
    FROM payable WHERE strftime(work_date, '%Y-%m') = '2024-12' GROUP BY 1
)
SELECT december.*, rate, {SALARY} AS salary FROM december JOIN final_rates ON id = employee_id
"""

MONTHLY_SALARIES = f"""
WITH months AS (
    SELECT employee_id, date_trunc('month', work_date)::DATE AS month_start, sum(work_hours)::BIGINT AS worked_hours
    FROM work_logs WHERE is_paid = false AND required_review = false AND work_date IS NOT NULL GROUP BY ALL
)
SELECT employee_id, month_start, employee_name, worked_hours, {SALARY} AS salary
FROM months JOIN employees ON id = employee_id
"""

PERIOD_SALARIES = f"""
SELECT employee_id, employee_name, sum(work_hours)::BIGINT AS worked_hours, rate, {SALARY} AS salary
FROM work_logs JOIN employees ON id = employee_id
WHERE is_paid = false AND required_review = false AND work_date BETWEEN '2024-11-16' AND '2024-12-15'
GROUP BY employee_id, employee_name, rate
"""

FIRST_PAYOUT = f"""
SELECT 1 AS payout, DATE '2024-11-16' AS first_day, DATE '2024-12-15' AS last_day, employee_id, count(*) AS log_rows,
       sum(work_hours)::BIGINT AS worked_hours, rate::BIGINT AS rate, {SALARY} AS salary
FROM work_logs JOIN employees ON id = employee_id
WHERE NOT is_paid AND NOT required_review AND work_date BETWEEN '2024-11-16' AND '2024-12-15' AND rate IS NOT NULL
GROUP BY employee_id, employees.rate
"""

REVIEW_NOTICES = """
SELECT DISTINCT date_trunc('month', work_date)::DATE AS month_start, employee_name
FROM work_logs JOIN employees ON id = employee_id WHERE is_paid = false AND required_review AND work_date IS NOT NULL
"""

BEST_WORKERS = """
WITH totals AS (
    SELECT project_id, employee_name, sum(work_hours)::BIGINT AS work_hours, count(DISTINCT work_date) AS work_days
    FROM work_logs JOIN employees ON id = employee_id WHERE is_paid IS NOT NULL AND project_id IS NOT NULL GROUP BY 1, 2
)
SELECT project_id, (row_number() OVER best)::INT AS place, employee_name, work_hours, work_days FROM totals
WINDOW best AS (PARTITION BY project_id ORDER BY work_hours DESC NULLS FIRST, work_days DESC, employee_name NULLS LAST)
QUALIFY place <= 3
"""

NOTICES_FOR_PERIOD = """
SELECT DISTINCT employee_name FROM work_logs JOIN employees ON id = employee_id
WHERE NOT is_paid AND required_review AND work_date BETWEEN '2024-11-16' AND '2024-12-15'
"""

NEW_STAFF = """
SELECT id AS employee_id, IF(rate IS NULL, NULL, DATE '2025-01-01') AS from_date, rate::BIGINT AS history_rate,
       employee_name, rate::BIGINT AS rate, 'hired' AS action
FROM employees
"""

ACCOUNTS_AFTER_ONE_DELIVERY = f"""
WITH {VALIDATED_ENTRIES},
logged AS (
    SELECT project_id, work_hours, outcome FROM judged
    UNION ALL SELECT project_id, work_hours, NULL FROM work_logs WHERE is_paid IS NOT NULL
)
SELECT id AS project_id, 1 AS added_in, NULL::INT AS closed_in, count(*) FILTER (outcome = 'accepted') AS accepted,
       count(*) FILTER (outcome != 'accepted') AS refused, 0::BIGINT AS bonus_hours,
       coalesce(sum(work_hours) FILTER (outcome IS NULL OR outcome = 'accepted'), 0)::BIGINT AS stored_hours
FROM projects LEFT JOIN logged ON project_id = id GROUP BY id
"""
