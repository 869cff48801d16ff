-- uses: folded_records
SELECT record_id,
       upper(regexp_replace(
           md5(concat_ws(':', department_id, account_id, upper(subscription_guid), resource_group)),
           '(..)(..)(..)(..)(..)(..)(..)(..)(.{4})', '\4\3\2\1-\6\5-\8\7-\9-'))
           AS resource_group_key,
       upper(regexp_replace(
           md5(concat_ws(':', meter_category, meter_subcategory, meter_name)),
           '(..)(..)(..)(..)(..)(..)(..)(..)(.{4})', '\4\3\2\1-\6\5-\8\7-\9-')) AS meter_key,
       usage_date, usage_location, instance_id, product, cost, consumed_quantity, unit_of_measure
FROM folded_records
