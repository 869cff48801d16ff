-- uses: month_fetches, stored
WITH load_window AS (
    SELECT least(DATE '2024-03-06', coalesce(max(usage_date) - 2, DATE '2023-06-01')) AS first_day
    FROM usage_records
),
months AS (
    SELECT export_id, greatest(billing_month, first_day) AS date_from,
           least(last_day(billing_month), DATE '2024-03-09') AS date_to
    FROM month_fetches
    JOIN load_window ON billing_month BETWEEN date_trunc('month', first_day) AND DATE '2024-03-09'
    QUALIFY NOT bool_or(outcome IN ('refused', 'exhausted')) OVER (ORDER BY billing_month)
),
loaded AS (
    SELECT * FROM export_charges JOIN months USING (export_id)
    WHERE usage_date BETWEEN date_from AND date_to
),
replaced AS (SELECT DISTINCT date_from, date_to FROM loaded)
SELECT usage_date, subscription_guid, count(*) AS records, sum(cost) AS cost,
       sum(consumed_quantity) AS quantity, sum(tag_rows)::BIGINT AS tag_rows
FROM (
    SELECT * FROM stored ANTI JOIN replaced ON usage_date BETWEEN date_from AND date_to
    UNION ALL BY NAME
    SELECT * FROM loaded
)
GROUP BY ALL
