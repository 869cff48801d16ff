-- uses: named_records
SELECT (3 - bit_count(grouping(department_name, account_name, subscription_name)))::INTEGER
           AS depth,
       department_name, account_name, subscription_name,
       sum(cost) AS cost, sum(consumed_quantity) AS quantity,
       count(*) AS records, count(DISTINCT resource) AS instances
FROM named_records
GROUP BY ROLLUP (department_name, account_name, subscription_name)
