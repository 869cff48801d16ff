-- uses: folded_records
SELECT (3 - bit_count(grouping(usage_year, month_name, usage_date)))::INTEGER
           AS depth,
       usage_year, month_name, usage_date,
       sum(cost) AS cost, sum(consumed_quantity) AS quantity,
       count(*) AS records, count(DISTINCT resource) AS instances
FROM folded_records
GROUP BY ROLLUP (usage_year, month_name, usage_date)
