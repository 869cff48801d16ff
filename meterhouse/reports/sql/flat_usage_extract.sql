-- uses: named_records
SELECT record_id, usage_date, year_month, department_name, account_name, subscription_name,
       subscription_guid, resource_group, meter_category, meter_subcategory, meter_name,
       usage_location, instance_id, cost, consumed_quantity
FROM named_records
