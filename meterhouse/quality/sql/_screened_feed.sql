cleansed_feed AS (
    SELECT * REPLACE (
        CASE
            WHEN coalesce(consumed_service, '') = '' AND lower(instance_id) LIKE '/subscriptions/%'
                THEN split_part(instance_id, '/', 7)
            ELSE coalesce(consumed_service, '')
        END AS consumed_service
    ), consumed_service AS raw_service
    FROM usage_feed
),
screened_feed AS (
    SELECT *,
           (usage_date BETWEEN date_from AND date_to) IS TRUE AS in_range,
           (list_max([length(t) FOR t IN [
                account_name, account_owner_email, consumed_service, cost_center,
                department_name, usage_location, meter_region, offer_id, part_number,
                resource_location, service_administrator_id, service_info1, service_info2,
                service_name, store_service_identifier, unit_of_measure
            ]]) > 50
            OR list_max([length(t) FOR t IN [
                meter_category, meter_name, meter_subcategory, resource_group, service_tier,
                subscription_name
            ]]) > 100
            OR length(product) > 150
            OR length(instance_id) > 512
            OR (abs(cost) < 1000000) IS NOT TRUE
            OR (abs(consumed_quantity) < 1000000000000) IS NOT TRUE
            OR (abs(resource_rate) < 1000000000000) IS NOT TRUE) IS TRUE AS over_limit,
           CASE
               WHEN trim(coalesce(tags, ''), E' \t\r\n') = '' THEN NULL
               WHEN NOT json_valid(tags) THEN 'syntax'
               WHEN json_type(tags) <> 'OBJECT' THEN 'syntax'
               WHEN list_has_any(json_type(tags, '$.*'), ['OBJECT', 'ARRAY']) THEN 'nested'
               WHEN list_unique([lower(rtrim(k, ' ')) FOR k IN json_keys(tags)])
                   < len(json_keys(tags)) THEN 'repeated_name'
               WHEN list_max([length(k) FOR k IN json_keys(tags)]) > 442
                   OR list_max([length(v) FOR v IN json_extract_string(tags, '$.*')]) > 256
                   THEN 'too_long'
           END AS tag_problem,
           CASE WHEN tag_problem IS NULL AND json_valid(tags) THEN tags ELSE '{}' END AS usable_tags
    FROM cleansed_feed LEFT JOIN feed_batches USING (batch_id)
),
batch_days AS (
    SELECT batch_id, fetched_at,
           unnest(generate_series(date_from, date_to, INTERVAL 1 DAY))::DATE AS usage_date
    FROM feed_batches
    WHERE batch_id IN (SELECT batch_id FROM screened_feed WHERE in_range)
)
