-- uses: folded_records, visible_tags
WITH everything AS (
    SELECT unnest(['fact_usage', 'dim_date', 'dim_location', 'dim_meter', 'dim_org']) AS table_name,
           unnest([
               count(*),
               count(DISTINCT usage_date),
               count(DISTINCT place),
               count(DISTINCT (meter_category, meter_subcategory, meter_name)),
               count(DISTINCT (department_id, account_id, subscription_guid, resource_group))
           ]) AS row_count,
           count(*) AS records, coalesce(sum(cost), 0) AS cost
    FROM folded_records
),
tagged AS (
    SELECT unnest(['bridge_tag', 'dim_tag']),
           unnest((SELECT [count(*), count(DISTINCT (name, value))] FROM visible_tags)),
           count(*), coalesce(sum(cost), 0)
    FROM usage_records SEMI JOIN visible_tags USING (record_id)
)
SELECT * FROM everything UNION ALL SELECT * FROM tagged
