-- uses: folded_records
SELECT meter_category, meter_subcategory, meter_name,
       lower(rtrim(unit_of_measure, ' ')) AS unit_of_measure, usage_month,
       sum(cost) AS cost, sum(consumed_quantity) AS quantity,
       sum(cost)::DOUBLE / nullif(sum(consumed_quantity), 0)::DOUBLE AS effective_rate,
       min(resource_rate) AS min_rate, max(resource_rate) AS max_rate,
       count(DISTINCT resource_rate) AS rate_count
FROM folded_records
GROUP BY ALL
