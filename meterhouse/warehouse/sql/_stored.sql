stored AS (
    SELECT r.*, (SELECT count(*) FROM usage_tags t WHERE t.record_id = r.record_id) AS tag_rows
    FROM usage_records r
),
staged AS (
    SELECT *, CASE WHEN tags = '' THEN 0 ELSE json_array_length(tags) END::BIGINT AS tag_rows
    FROM usage_stage
)
