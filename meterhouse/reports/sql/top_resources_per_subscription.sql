-- uses: folded_records
SELECT subscription_guid, usage_month,
       (row_number() OVER (
           PARTITION BY subscription_guid, usage_month ORDER BY cost DESC, resource
       ))::INTEGER AS cost_rank,
       resource AS instance_id, cost, cost::DOUBLE / nullif(bill, 0)::DOUBLE AS cost_share
FROM (
    SELECT subscription_guid, usage_month, resource, sum(cost) AS cost,
           sum(sum(cost)) OVER (PARTITION BY subscription_guid, usage_month) AS bill
    FROM folded_records
    GROUP BY subscription_guid, usage_month, resource
)
WHERE resource <> ''
QUALIFY cost_rank <= 5
