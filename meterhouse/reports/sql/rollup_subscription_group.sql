-- uses: named_records
SELECT (2 - bit_count(grouping(subscription_label, resource_group)))::INTEGER
           AS depth,
       subscription_label, resource_group,
       sum(cost) AS cost, sum(consumed_quantity) AS quantity,
       count(*) AS records, count(DISTINCT resource) AS instances
FROM named_records
GROUP BY ROLLUP (subscription_label, resource_group)
