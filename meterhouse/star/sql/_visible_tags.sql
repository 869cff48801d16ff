folded_tags AS (
    SELECT *, lower(rtrim(tag_name, ' ')) AS name, lower(rtrim(tag_value, ' ')) AS value
    FROM usage_tags
),
visible_tags AS (
    SELECT * FROM folded_tags WHERE name NOT LIKE 'hidden-%' AND name NOT LIKE 'link:%'
)
