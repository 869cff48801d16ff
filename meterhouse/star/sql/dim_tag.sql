-- uses: tag_keys
SELECT name AS name_folded, value AS value_folded, tag_key, tag_name, tag_value
FROM visible_tags JOIN tag_keys USING (name, value)
QUALIFY row_number() OVER (PARTITION BY name, value ORDER BY tag_name, tag_value) = 1
