-- uses: visible_tags
WITH items AS (
    SELECT * FROM (SELECT DISTINCT record_id, name || '=' || value AS item FROM visible_tags)
    QUALIFY count(*) OVER (PARTITION BY item) * 1000 >= (SELECT count(*) FROM usage_records)
),
choices AS (
    SELECT record_id, list(item ORDER BY item) AS basket, unnest(range(1, 1 << count(*))) AS chosen
    FROM items
    GROUP BY record_id
),
subsets AS (
    SELECT record_id, list_filter(basket, lambda item, n: (chosen >> (n - 1)) & 1 = 1) AS subset
    FROM choices
)
SELECT array_to_string(subset, '; ') AS tag_set, len(subset)::INTEGER AS set_size,
       count(*) AS records, sum(cost) AS cost
FROM subsets JOIN usage_records USING (record_id)
GROUP BY subset
HAVING records * 1000 >= (SELECT count(*) FROM usage_records)
