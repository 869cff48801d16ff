-- uses: export_charges
SELECT file_id, account_id, account_name, account_owner_email, additional_info,
       charges_billed_separately, consumed_quantity::DECIMAL(28,16) AS consumed_quantity,
       consumed_service, consumed_service_id, cost::DECIMAL(28,22) AS cost, cost_center,
       usage_date, department_id, department_name, instance_id, usage_location, meter_category,
       meter_id, meter_name, meter_region, meter_subcategory, offer_id, part_number, product,
       product_id, resource_group, resource_guid, resource_location, resource_location_id,
       resource_rate::DECIMAL(28,16) AS resource_rate, service_administrator_id, service_info1,
       service_info2, service_name, service_tier, store_service_identifier, subscription_guid,
       subscription_id, subscription_name, unit_of_measure, tag_rows::INTEGER AS tag_count
FROM export_charges
WHERE usage_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  AND file_id NOT IN (SELECT file_id FROM export_charges WHERE reason IS NOT NULL)
