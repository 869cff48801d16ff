-- uses: screened_feed
SELECT row_id, generate_subscripts(json_keys(usable_tags), 1)::INTEGER AS tag_position,
       unnest(json_keys(usable_tags)) AS tag_name,
       unnest([coalesce(v, '') FOR v IN json_extract_string(usable_tags, '$.*')]) AS tag_value,
       NULL AS problem
FROM screened_feed
UNION ALL
SELECT row_id, 0, NULL, NULL, tag_problem FROM screened_feed WHERE tag_problem IS NOT NULL
