WITH items AS (
    SELECT subscription_guid, date_trunc('month', usage_date)::DATE AS usage_month,
           [lower(rtrim(part, ' ')) FOR part IN [
               meter_category, meter_subcategory, meter_name, meter_region, unit_of_measure
           ]] AS item,
           sum(cost) AS c, sum(consumed_quantity) AS q
    FROM usage_records GROUP BY ALL
),
pairs AS (
    SELECT subscription_guid, usage_month, c, old_c,
           CASE WHEN q > 0 AND old_q > 0 THEN q::DOUBLE * (old_c::DOUBLE / old_q::DOUBLE) END
               AS repriced
    FROM items
    FULL JOIN (
        SELECT subscription_guid, (usage_month + INTERVAL 1 MONTH)::DATE AS usage_month, item,
               c AS old_c, q AS old_q
        FROM items
    ) USING (subscription_guid, usage_month, item)
)
SELECT subscription_guid, usage_month,
       coalesce(sum(c), 0) AS cost, coalesce(sum(old_c), 0) AS previous_cost,
       coalesce(sum(c) FILTER (old_c IS NULL), 0) AS started_effect,
       coalesce(-sum(old_c) FILTER (c IS NULL), 0) AS stopped_effect,
       coalesce(sum(c - old_c) FILTER (repriced IS NULL), 0) AS other_effect,
       coalesce(sum(repriced), 0) AS cost_at_old_prices,
       coalesce(sum(repriced - old_c), 0) AS volume_effect,
       coalesce(sum(c - repriced), 0) AS price_effect
FROM pairs
WHERE usage_month <= (SELECT max(usage_date) FROM usage_records)
GROUP BY ALL
