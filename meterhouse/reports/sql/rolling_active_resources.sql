-- uses: folded_records
WITH billed AS (
    SELECT DISTINCT department_id, resource, usage_date,
           min(usage_date) OVER (PARTITION BY department_id, resource) AS first_seen
    FROM folded_records
)
SELECT d.department_id, d.usage_date,
       count(DISTINCT resource) FILTER (b.usage_date = d.usage_date) AS instances_day,
       count(DISTINCT resource) AS instances_30_days,
       count(DISTINCT resource) FILTER (first_seen = d.usage_date) AS instances_new
FROM (SELECT DISTINCT department_id, usage_date FROM billed) d
JOIN billed b ON b.department_id = d.department_id
    AND b.usage_date BETWEEN d.usage_date - 29 AND d.usage_date
GROUP BY ALL
