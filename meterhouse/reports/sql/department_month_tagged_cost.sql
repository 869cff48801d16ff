-- uses: named_records, visible_tags
SELECT department_name, year_month,
       sum(cost) AS cost, sum(consumed_quantity) AS quantity,
       count(*) AS records, count(DISTINCT resource) AS instances
FROM named_records
WHERE record_id IN (
    SELECT record_id FROM visible_tags WHERE (name, value) IN (('env', 'prod'), ('team', 'heron')))
GROUP BY ALL
