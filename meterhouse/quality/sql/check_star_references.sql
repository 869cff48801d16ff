WITH members AS (
    SELECT in_feed, unnest(['date', 'location', 'meter', 'org']) AS relationship,
           unnest([
               usage_date::VARCHAR,
               texts[1],
               array_to_string(texts[2:4], ':'),
               concat_ws(':', department_id, account_id, subscription_guid, texts[5])
           ]) AS member
    FROM (
        SELECT *, row_id IS NOT NULL AS in_feed,
               [
                   lower(rtrim(coalesce(t, ''), ' '))
                   FOR t IN [
                       usage_location, meter_category, meter_subcategory, meter_name,
                       resource_group]
               ] AS texts
        FROM (FROM usage_feed UNION ALL BY NAME FROM usage_records)
    )
)
SELECT relationship, member, count(*) AS orphan_rows
FROM members ANTI JOIN (FROM members WHERE NOT in_feed) USING (relationship, member)
GROUP BY ALL
UNION ALL
SELECT 'record', record_id, count(*)
FROM usage_tags ANTI JOIN usage_records USING (record_id)
GROUP BY ALL
