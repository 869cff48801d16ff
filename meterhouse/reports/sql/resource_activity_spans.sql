-- uses: folded_records
WITH spans AS (
    SELECT resource AS instance_id, min(usage_date) AS span_start, max(usage_date) AS span_end,
           sum(cost) AS cost
    FROM (
        SELECT *, dense_rank() OVER (PARTITION BY resource ORDER BY usage_date) AS day_no
        FROM folded_records
        WHERE resource <> ''
    )
    GROUP BY resource, usage_date - day_no::INTEGER
)
SELECT *,
       (span_start - lag(span_end) OVER (PARTITION BY instance_id ORDER BY span_start) - 1)::INTEGER
           AS gap_before
FROM spans
