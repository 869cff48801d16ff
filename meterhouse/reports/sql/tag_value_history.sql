-- uses: folded_records, visible_tags
WITH daily AS (
    SELECT resource, name, usage_date, day_no, min(value) AS value
    FROM (
        SELECT *, dense_rank() OVER (PARTITION BY resource ORDER BY usage_date) AS day_no
        FROM folded_records
        WHERE resource <> ''
    )
    JOIN visible_tags USING (record_id)
    GROUP BY ALL
),
marked AS (
    SELECT *,
           (lag(value) OVER days = value AND lag(day_no) OVER days = day_no - 1) IS NOT TRUE
               AS starts
    FROM daily
    WINDOW days AS (PARTITION BY resource, name ORDER BY usage_date)
)
SELECT resource AS instance_id, name AS tag_name, valid_from, max(usage_date) AS valid_to,
       value AS tag_value, count(*) AS billed_days
FROM (
    SELECT *,
           max(usage_date) FILTER (starts) OVER (PARTITION BY resource, name ORDER BY usage_date)
               AS valid_from
    FROM marked
)
GROUP BY ALL
