-- uses: folded_records
SELECT resource AS instance_id, cost, row_number() OVER dearest_first AS cost_rank,
       sum(cost) OVER dearest_first AS cumulative_cost,
       cumulative_cost::DOUBLE / nullif(sum(cost) OVER (), 0)::DOUBLE AS cumulative_share
FROM (SELECT resource, sum(cost) AS cost FROM folded_records WHERE resource <> '' GROUP BY ALL)
WINDOW dearest_first AS (ORDER BY cost DESC, resource)
