-- uses: folded_records, visible_tags
resources AS (
    SELECT resource, sum(cost) AS cost FROM folded_records WHERE resource <> '' GROUP BY ALL
),
stated_links AS (
    SELECT DISTINCT resource AS a, regexp_replace(name, '^(hidden-)?link:', '') AS b
    FROM folded_records JOIN folded_tags USING (record_id)
    WHERE regexp_matches(name, '^(hidden-)?link:') AND resource <> ''
),
links AS (
    SELECT unnest([a, b]) AS a, unnest([b, a]) AS b
    FROM stated_links
    WHERE b IN (SELECT resource FROM resources)
)
