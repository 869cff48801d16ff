WITH tagged AS (
    SELECT * FROM usage_records
    LEFT JOIN (
        SELECT record_id, list([tag_name, tag_value] ORDER BY tag_name, tag_value) AS tags
        FROM usage_tags GROUP BY ALL
    ) USING (record_id)
)
SELECT first_record_id, usage_date, subscription_guid, instance_id, meter_id, copies,
       total - cost AS extra_cost
FROM (
    SELECT * EXCLUDE (record_id), min(record_id) AS first_record_id, count(*) AS copies,
           sum(cost) AS total
    FROM tagged
    GROUP BY ALL
)
WHERE copies > 1
