SELECT *, string_split(instance_id, '/')[-1] AS resource_name
FROM (
    SELECT subscription_guid, lower(rtrim(instance_id, ' ')) AS instance_id FROM usage_feed
    EXCEPT
    SELECT subscription_guid, lower(rtrim(instance_id, ' ')) FROM usage_records
)
WHERE instance_id <> ''
