-- uses: export_charges, stored
WITH loaded AS (
    SELECT * FROM export_charges JOIN sound_exports USING (export_id)
    WHERE date_trunc('month', usage_date) = billing_month
    QUALIFY attempt = max(attempt) OVER (PARTITION BY billing_month)
)
SELECT usage_date, subscription_guid, export_id, count(*) AS records, sum(cost) AS cost,
       sum(consumed_quantity) AS quantity, sum(tag_rows)::BIGINT AS tag_rows
FROM (
    SELECT * FROM stored
    WHERE date_trunc('month', usage_date) NOT IN (SELECT billing_month FROM loaded)
    UNION ALL BY NAME
    SELECT * FROM loaded
)
GROUP BY ALL
