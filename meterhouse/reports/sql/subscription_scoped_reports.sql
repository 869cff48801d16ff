-- uses: folded_records, visible_tags
WITH viewers AS (
    SELECT DISTINCT subscription_guid, lower(rtrim(holder, ' ')) AS viewer
    FROM (
        SELECT subscription_guid, unnest([account_owner_email, service_administrator_id]) AS holder
        FROM usage_records
        QUALIFY usage_date = max(usage_date) OVER (PARTITION BY subscription_guid)
    )
    WHERE viewer != ''
),
seen AS (FROM folded_records JOIN viewers USING (subscription_guid)),
tags AS (
    SELECT viewer, year_month, count(DISTINCT (name, value)) AS n
    FROM seen JOIN visible_tags USING (record_id) GROUP BY ALL
)
SELECT viewer, year_month, count(DISTINCT subscription_guid) AS subscriptions,
       sum(cost) AS cost, sum(consumed_quantity) AS quantity, count(*) AS records,
       count(DISTINCT resource) AS instances, coalesce(max(n), 0) AS visible_tags
FROM seen LEFT JOIN tags USING (viewer, year_month)
GROUP BY ALL
