-- uses: visible_tags
SELECT record_id, usage_date, subscription_guid, instance_id, cost, consumed_quantity
FROM usage_records
WHERE record_id IN (
    SELECT record_id FROM visible_tags
    WHERE (name, value) IN (('env', 'dev'), ('team', 'otter'), ('région', 'île brume'))
       OR name IN ('owner', 'hidden-title'))
