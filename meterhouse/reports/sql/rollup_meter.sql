-- uses: folded_records
SELECT (3 - bit_count(grouping(meter_category, meter_subcategory, meter_name)))::INTEGER
           AS depth,
       meter_category, meter_subcategory, meter_name,
       sum(cost) AS cost, sum(consumed_quantity) AS quantity,
       count(*) AS records, count(DISTINCT resource) AS instances
FROM folded_records
GROUP BY ROLLUP (meter_category, meter_subcategory, meter_name)
