-- uses: named_records
SELECT (2 - bit_count(grouping(department_name, account_name)))::INTEGER AS org_depth,
       (3 - bit_count(grouping(usage_year, quarter_name, month_name)))::INTEGER AS date_depth,
       department_name, account_name, usage_year, quarter_name, month_name,
       sum(cost) AS cost, sum(consumed_quantity) AS quantity,
       count(*) AS records, count(DISTINCT resource) AS instances
FROM named_records
GROUP BY ROLLUP (department_name, account_name), ROLLUP (usage_year, quarter_name, month_name)
