-- uses: folded_records
WITH monthly AS (
    SELECT subscription_guid, meter_category, usage_month, sum(cost) AS total
    FROM folded_records
    GROUP BY ALL
),
shifted AS (SELECT * REPLACE ((usage_month + INTERVAL 1 MONTH)::DATE AS usage_month) FROM monthly)
SELECT subscription_guid, meter_category, usage_month, coalesce(monthly.total, 0) AS cost,
       coalesce(shifted.total, 0) AS previous_cost, cost - previous_cost AS cost_change,
       cost_change::DOUBLE / abs(nullif(previous_cost, 0))::DOUBLE AS change_ratio
FROM monthly FULL JOIN shifted USING (subscription_guid, meter_category, usage_month)
WHERE usage_month <= (SELECT max(usage_date) FROM usage_records)
