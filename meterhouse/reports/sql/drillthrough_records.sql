-- uses: named_records, visible_tags
SELECT record_id, usage_date, product, cost AS extended_cost, consumed_quantity, unit_of_measure,
       instance_id
FROM named_records
WHERE usage_year = 2023 AND department_name = 'core platform'
  AND record_id IN (SELECT record_id FROM visible_tags WHERE name = 'env' AND value = 'prod')
