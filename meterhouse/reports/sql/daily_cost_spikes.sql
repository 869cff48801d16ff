WITH daily AS (
    SELECT subscription_guid, usage_date, sum(cost) AS cost FROM usage_records GROUP BY ALL
)
SELECT d.subscription_guid, d.usage_date, d.cost,
       list(h.cost ORDER BY h.cost)[(count(*) + 1) // 2] AS baseline,
       count(*)::INTEGER AS history_days
FROM daily d
JOIN daily h ON h.subscription_guid = d.subscription_guid
    AND h.usage_date BETWEEN d.usage_date - 28 AND d.usage_date - 1
GROUP BY d.subscription_guid, d.usage_date, d.cost
HAVING history_days >= 7 AND baseline > 0 AND d.cost > baseline + baseline + baseline
