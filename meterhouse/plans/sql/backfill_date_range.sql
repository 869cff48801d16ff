-- uses: month_fetches, stored
WITH months AS (
    SELECT export_id, greatest(billing_month, DATE '2023-10-15') AS date_from,
           least(last_day(billing_month), DATE '2024-05-10') AS date_to,
           outcome IN ('refused', 'exhausted') AS failed,
           bool_or(outcome IN ('refused', 'exhausted')) OVER (
               ORDER BY billing_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS too_late
    FROM month_fetches
    WHERE billing_month BETWEEN DATE '2023-10-01' AND DATE '2024-05-01'
),
held AS (
    SELECT date_from, count(record_id) AS records, sum(cost) AS cost, sum(tag_rows) AS tag_rows
    FROM months LEFT JOIN stored ON usage_date BETWEEN date_from AND date_to
    GROUP BY ALL
),
loaded AS (
    SELECT date_from, count(*) AS records, sum(cost) AS cost, sum(tag_rows) AS tag_rows
    FROM months JOIN export_charges USING (export_id)
    WHERE usage_date BETWEEN date_from AND date_to AND too_late IS NOT TRUE
    GROUP BY ALL
)
SELECT date_from, date_to,
       CASE
           WHEN too_late THEN 'not_run'
           WHEN failed THEN 'failed'
           WHEN loaded.records IS NULL THEN 'no_rows'
           ELSE 'committed'
       END AS outcome,
       CASE WHEN loaded.records IS NULL THEN 0 ELSE held.records END AS rows_deleted,
       coalesce(loaded.records, 0) AS rows_inserted,
       coalesce(loaded.records, held.records) AS records,
       coalesce(loaded.cost, held.cost, 0) AS cost,
       coalesce(loaded.tag_rows, held.tag_rows, 0)::BIGINT AS tag_rows
FROM months JOIN held USING (date_from) LEFT JOIN loaded USING (date_from)
