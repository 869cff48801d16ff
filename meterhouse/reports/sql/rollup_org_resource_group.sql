-- uses: named_records
SELECT (4 - bit_count(grouping(
           department_name, account_name, subscription_name, resource_group)))::INTEGER AS depth,
       department_name, account_name, subscription_name, resource_group,
       sum(cost) AS cost, sum(consumed_quantity) AS quantity,
       count(*) AS records, count(DISTINCT resource) AS instances
FROM named_records
GROUP BY ROLLUP (department_name, account_name, subscription_name, resource_group)
