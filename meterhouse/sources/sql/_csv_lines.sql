expected AS (
    SELECT [
        'AccountId', 'AccountName', 'AccountOwnerEmail', 'AdditionalInfo',
        'ChargesBilledSeparately', 'ConsumedQuantity', 'ConsumedService', 'ConsumedServiceId',
        'Cost', 'CostCenter', 'Date', 'DepartmentId', 'DepartmentName', 'InstanceId', 'Location',
        'MeterCategory', 'MeterId', 'MeterName', 'MeterRegion', 'MeterSubCategory', 'OfferId',
        'PartNumber', 'Product', 'ProductId', 'ResourceGroup', 'ResourceGuid',
        'ResourceLocation', 'ResourceLocationId', 'ResourceRate', 'ServiceAdministratorId',
        'ServiceInfo1', 'ServiceInfo2', 'ServiceName', 'ServiceTier', 'StoreServiceIdentifier',
        'SubscriptionGuid', 'SubscriptionId', 'SubscriptionName', 'Tags', 'UnitOfMeasure'
    ] AS names
),
split_lines AS (
    SELECT *,
           regexp_replace(line_text, '\r$', '') AS body,
           regexp_full_match(body || ',', '(("([^"]|"")*"|[^",\r\n]*),)*') AS is_csv,
           [
               CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
               FOR cell IN regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)
           ] AS cells
    FROM export_lines
),
headers AS (SELECT file_id, cells AS header FROM split_lines WHERE line_no = 2),
record_lines AS (
    SELECT *, is_csv AND len(cells) = len(header) AS has_shape
    FROM split_lines LEFT JOIN headers USING (file_id)
    WHERE line_no > 2 AND body <> ''
)
