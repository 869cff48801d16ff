WITH different AS (
    SELECT batch_id, count(*) AS charges
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM usage_feed)
    GROUP BY ALL
),
counted AS (
    SELECT batch_id, count(*) AS feed_rows,
           count(*) FILTER (usage_date < date_from OR usage_date > date_to) AS out_of_range,
           count(*) FILTER (instance_id IS NULL OR trim(instance_id, ' ') = '') AS missing_instance,
           count(*) FILTER (
               trim(instance_id, ' ') <> ''
               AND (lower(instance_id) NOT LIKE '/subscriptions/%'
                    OR len(string_split(instance_id, '/')) < 9)) AS incomplete_instance,
           count(*) FILTER (consumed_service IS NULL OR consumed_service = '') AS blank_service,
           count(*) FILTER (resource_guid IS NULL) AS missing_guid,
           count(*) - any_value(charges) AS repeats
    FROM usage_feed JOIN feed_batches USING (batch_id) JOIN different USING (batch_id)
    GROUP BY batch_id
)
SELECT batch_id, coalesce(feed_rows, 0) AS feed_rows, coalesce(out_of_range, 0) AS out_of_range,
       coalesce(missing_instance, 0) AS missing_instance,
       coalesce(incomplete_instance, 0) AS incomplete_instance,
       coalesce(blank_service, 0) AS blank_service, coalesce(missing_guid, 0) AS missing_guid,
       coalesce(repeats, 0) AS repeats
FROM feed_batches LEFT JOIN counted USING (batch_id)
