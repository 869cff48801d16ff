-- uses: counting_rows
SELECT usage_month, tag_name, tag_value, count(*) AS records, sum(cost) AS cost
FROM (
    SELECT date_trunc('month', usage_date)::DATE AS usage_month, cost,
           lower(rtrim(unnest(json_keys(usable_tags)), ' ')) AS tag_name,
           lower(rtrim(
               unnest([coalesce(v, '') FOR v IN json_extract_string(usable_tags, '$.*')]), ' '
           )) AS tag_value
    FROM counting_rows
)
WHERE tag_name NOT LIKE 'hidden-%' AND tag_name NOT LIKE 'link:%'
GROUP BY ALL
