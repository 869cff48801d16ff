-- uses: csv_lines
raw_charges AS (
    SELECT file_id, line_no, export_id, line_text, has_shape,
           list_has_all(header, (SELECT names FROM expected)) AS has_fields,
           cells[list_position(header, 'AccountId')] AS account_id,
           cells[list_position(header, 'AccountName')] AS account_name,
           cells[list_position(header, 'AccountOwnerEmail')] AS account_owner_email,
           cells[list_position(header, 'AdditionalInfo')] AS additional_info,
           cells[list_position(header, 'ChargesBilledSeparately')] AS charges_billed_separately,
           cells[list_position(header, 'ConsumedQuantity')] AS consumed_quantity,
           cells[list_position(header, 'ConsumedService')] AS consumed_service,
           cells[list_position(header, 'ConsumedServiceId')] AS consumed_service_id,
           cells[list_position(header, 'Cost')] AS cost,
           cells[list_position(header, 'CostCenter')] AS cost_center,
           cells[list_position(header, 'Date')] AS usage_date,
           cells[list_position(header, 'DepartmentId')] AS department_id,
           cells[list_position(header, 'DepartmentName')] AS department_name,
           cells[list_position(header, 'InstanceId')] AS instance_id,
           cells[list_position(header, 'Location')] AS usage_location,
           cells[list_position(header, 'MeterCategory')] AS meter_category,
           cells[list_position(header, 'MeterId')] AS meter_id,
           cells[list_position(header, 'MeterName')] AS meter_name,
           cells[list_position(header, 'MeterRegion')] AS meter_region,
           cells[list_position(header, 'MeterSubCategory')] AS meter_subcategory,
           cells[list_position(header, 'OfferId')] AS offer_id,
           cells[list_position(header, 'PartNumber')] AS part_number,
           cells[list_position(header, 'Product')] AS product,
           cells[list_position(header, 'ProductId')] AS product_id,
           cells[list_position(header, 'ResourceGroup')] AS resource_group,
           cells[list_position(header, 'ResourceGuid')] AS resource_guid,
           cells[list_position(header, 'ResourceLocation')] AS resource_location,
           cells[list_position(header, 'ResourceLocationId')] AS resource_location_id,
           cells[list_position(header, 'ResourceRate')] AS resource_rate,
           cells[list_position(header, 'ServiceAdministratorId')] AS service_administrator_id,
           cells[list_position(header, 'ServiceInfo1')] AS service_info1,
           cells[list_position(header, 'ServiceInfo2')] AS service_info2,
           cells[list_position(header, 'ServiceName')] AS service_name,
           cells[list_position(header, 'ServiceTier')] AS service_tier,
           cells[list_position(header, 'StoreServiceIdentifier')] AS store_service_identifier,
           cells[list_position(header, 'SubscriptionGuid')] AS subscription_guid,
           cells[list_position(header, 'SubscriptionId')] AS subscription_id,
           cells[list_position(header, 'SubscriptionName')] AS subscription_name,
           cells[list_position(header, 'Tags')] AS tags,
           cells[list_position(header, 'UnitOfMeasure')] AS unit_of_measure
    FROM record_lines
),
checked_charges AS (
    SELECT *,
           try_strptime(
               regexp_extract(
                   usage_date, '^(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})([T ]\d.*)?$', 1),
               ['%Y-%m-%d', '%m/%d/%Y'])::DATE AS parsed_date,
           parsed_date IS NOT NULL
           AND list_bool_and([
               regexp_full_match(n, '[+-]?\d+') AND TRY_CAST(n AS INTEGER) IS NOT NULL
               FOR n IN [
                   account_id, consumed_service_id, department_id, product_id,
                   resource_location_id]])
           AND regexp_full_match(subscription_id, '[+-]?\d+')
           AND TRY_CAST(subscription_id AS BIGINT) IS NOT NULL
           AND list_bool_and([
               regexp_full_match(d, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               FOR d IN [cost, consumed_quantity, resource_rate]])
           AND lower(charges_billed_separately) IN ('true', 'false')
           AND list_bool_and([
               regexp_full_match(lower(g), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
               FOR g IN [meter_id, subscription_guid, nullif(resource_guid, '')]]) AS has_types,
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
           END AS tag_problem
    FROM raw_charges
),
typed_charges AS (
    SELECT * REPLACE (
        TRY_CAST(account_id AS BIGINT) AS account_id,
        TRY_CAST(charges_billed_separately AS BOOLEAN) AS charges_billed_separately,
        TRY_CAST(consumed_quantity AS DECIMAL(38,16)) AS consumed_quantity,
        TRY_CAST(consumed_service_id AS BIGINT) AS consumed_service_id,
        TRY_CAST(cost AS DECIMAL(38,22)) AS cost,
        TRY_CAST(department_id AS BIGINT) AS department_id,
        TRY_CAST(product_id AS BIGINT) AS product_id,
        TRY_CAST(resource_location_id AS BIGINT) AS resource_location_id,
        TRY_CAST(resource_rate AS DECIMAL(38,16)) AS resource_rate,
        TRY_CAST(subscription_id AS BIGINT) AS subscription_id,
        parsed_date AS usage_date,
        upper(meter_id) AS meter_id,
        upper(subscription_guid) AS subscription_guid,
        coalesce(upper(nullif(resource_guid, '')), '00000000-0000-0000-0000-000000000000')
            AS resource_guid,
        CASE
            WHEN coalesce(consumed_service, '') = '' AND lower(instance_id) LIKE '/subscriptions/%'
                THEN split_part(instance_id, '/', 7)
            ELSE coalesce(consumed_service, '')
        END AS consumed_service
    )
    FROM checked_charges
),
export_charges AS MATERIALIZED (
    SELECT *,
           CASE
               WHEN has_fields IS NOT TRUE THEN 'header'
               WHEN NOT has_shape THEN 'shape'
               WHEN NOT has_types THEN 'type'
               WHEN list_max([length(t) FOR t IN [
                       account_name, account_owner_email, consumed_service, cost_center,
                       department_name, usage_location, meter_region, offer_id, part_number,
                       resource_location, service_administrator_id, service_info1, service_info2,
                       service_name, store_service_identifier, unit_of_measure
                   ]]) > 50
                   OR list_max([length(t) FOR t IN [
                       meter_category, meter_name, meter_subcategory, resource_group,
                       service_tier, subscription_name
                   ]]) > 100
                   OR length(product) > 150
                   OR length(instance_id) > 512
                   OR (abs(cost) < 1000000) IS NOT TRUE
                   OR (abs(consumed_quantity) < 1000000000000) IS NOT TRUE
                   OR (abs(resource_rate) < 1000000000000) IS NOT TRUE THEN 'limit'
               WHEN tag_problem IS NOT NULL THEN 'tags'
           END AS reason,
           CASE WHEN json_valid(tags) THEN len(json_keys(tags)) ELSE 0 END AS tag_rows
    FROM typed_charges
),
sound_exports AS (
    SELECT * FROM billing_exports
    WHERE http_status = 200
      AND export_id NOT IN (SELECT export_id FROM export_charges WHERE reason IS NOT NULL)
)
