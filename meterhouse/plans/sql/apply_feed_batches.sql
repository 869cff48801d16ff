-- uses: screened_feed, stored
WITH owners AS (
    SELECT usage_date, batch_id
    FROM batch_days
    WHERE batch_id NOT IN (
        SELECT batch_id FROM screened_feed
        WHERE in_range AND (over_limit OR tag_problem IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY usage_date ORDER BY fetched_at DESC, batch_id DESC) = 1
)
SELECT usage_date, subscription_guid, batch_id, count(*) AS records, sum(cost) AS cost,
       sum(consumed_quantity) AS quantity, sum(tag_rows)::BIGINT AS tag_rows
FROM (
    SELECT * FROM stored ANTI JOIN owners USING (usage_date)
    UNION ALL BY NAME
    SELECT *, len(json_keys(usable_tags)) AS tag_rows
    FROM screened_feed JOIN owners USING (usage_date, batch_id)
)
GROUP BY ALL
