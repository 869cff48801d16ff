-- uses: screened_feed
SELECT row_id, column_name, batch_id, 'width' AS rule, length(text)::INTEGER AS actual_length
FROM cleansed_feed UNPIVOT (text FOR column_name IN (
    account_name, account_owner_email, consumed_service, cost_center, department_name,
    instance_id, usage_location, meter_category, meter_name, meter_region, meter_subcategory,
    offer_id, part_number, product, resource_group, resource_location, service_administrator_id,
    service_info1, service_info2, service_name, service_tier, store_service_identifier,
    subscription_name, unit_of_measure
))
WHERE length(text) > CASE
    WHEN column_name = 'instance_id' THEN 512
    WHEN column_name = 'product' THEN 150
    WHEN column_name IN (
        'meter_category', 'meter_name', 'meter_subcategory', 'resource_group', 'service_tier',
        'subscription_name'
    ) THEN 100
    ELSE 50
END
UNION ALL
SELECT row_id, 'cost', batch_id, 'range', NULL FROM usage_feed WHERE abs(cost) >= 1000000
UNION ALL
SELECT row_id, 'consumed_quantity', batch_id, 'range', NULL FROM usage_feed
WHERE abs(consumed_quantity) >= 1000000000000
UNION ALL
SELECT row_id, 'resource_rate', batch_id, 'range', NULL FROM usage_feed
WHERE abs(resource_rate) >= 1000000000000
