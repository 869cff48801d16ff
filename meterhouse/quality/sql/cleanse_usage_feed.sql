-- uses: screened_feed
SELECT row_id, batch_id, usage_date, coalesce(instance_id, '') AS instance_id,
       coalesce(resource_group, '') AS resource_group,
       coalesce(resource_guid, '00000000-0000-0000-0000-000000000000') AS resource_guid,
       consumed_service, coalesce(raw_service, '') <> consumed_service AS service_filled
FROM screened_feed
WHERE in_range
