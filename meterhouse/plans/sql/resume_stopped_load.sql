-- uses: month_fetches, stored
WITH left_over AS (
    SELECT * FROM staged WHERE usage_date BETWEEN DATE '2024-02-10' AND DATE '2024-02-29'
),
resume AS (SELECT coalesce(max(usage_date), DATE '2024-02-10') AS resume_date FROM left_over),
chosen AS (
    SELECT export_id FROM month_fetches WHERE billing_month = DATE '2024-02-01' AND outcome = 'ok'
),
loaded AS (
    SELECT *, 'staged' AS origin FROM left_over
    WHERE usage_date < (FROM resume) AND EXISTS (FROM chosen)
    UNION ALL BY NAME
    SELECT *, 'refetched' AS origin FROM export_charges JOIN chosen USING (export_id)
    WHERE usage_date BETWEEN (FROM resume) AND DATE '2024-02-29'
)
SELECT usage_date, subscription_guid, origin, count(*) AS records, sum(cost) AS cost,
       sum(consumed_quantity) AS quantity, sum(tag_rows)::BIGINT AS tag_rows
FROM (
    SELECT *, 'stored' AS origin FROM stored
    WHERE usage_date NOT BETWEEN DATE '2024-02-10' AND DATE '2024-02-29' OR NOT EXISTS (FROM loaded)
    UNION ALL BY NAME
    SELECT * FROM loaded
)
GROUP BY ALL
