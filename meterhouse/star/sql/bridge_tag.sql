-- uses: tag_keys
SELECT record_id, tag_key, tag_name, tag_value FROM visible_tags JOIN tag_keys USING (name, value)
