WITH runs AS (
    SELECT run_date, unnest([false, true]) AS fresh
    FROM unnest([DATE '2024-02-28', DATE '2024-03-10', DATE '2024-06-02']) AS dates(run_date)
),
windows AS (
    SELECT *,
           least(run_date - 4, coalesce(
               CASE WHEN NOT fresh THEN (SELECT max(usage_date) - 2 FROM usage_records) END,
               (date_trunc('month', run_date) - INTERVAL 9 MONTH)::DATE)) AS first_day
    FROM runs
),
days AS (
    SELECT run_date, fresh,
           unnest(generate_series(first_day, run_date - 1, INTERVAL 1 DAY))::DATE AS day
    FROM windows
)
SELECT run_date, fresh, min(day) AS date_from, max(day) AS date_to,
       count(record_id) AS stored_records, coalesce(sum(cost), 0) AS stored_cost
FROM days LEFT JOIN usage_records ON usage_date = day
GROUP BY run_date, fresh, last_day(day)
