WITH staged AS (SELECT * EXCLUDE (tags) FROM usage_stage),
stored AS (
    SELECT * EXCLUDE (record_id) FROM usage_records
    WHERE usage_date BETWEEN (SELECT min(usage_date) FROM staged)
                         AND (SELECT max(usage_date) FROM staged)
),
sides AS (
    SELECT usage_date, 'stored' AS side, -cost AS cost FROM stored
    UNION ALL
    SELECT usage_date, 'staged', cost FROM staged
    UNION ALL
    SELECT usage_date, 'both', 0 FROM (FROM stored INTERSECT ALL FROM staged)
)
SELECT usage_date, count(*) FILTER (side = 'stored') AS stored_rows,
       count(*) FILTER (side = 'staged') AS staged_rows,
       count(*) FILTER (side = 'both') AS unchanged,
       staged_rows - unchanged AS added, stored_rows - unchanged AS removed,
       sum(cost) AS cost_change, stored_rows = staged_rows AS counts_match
FROM sides
GROUP BY usage_date
