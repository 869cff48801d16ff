sightings AS (
    SELECT *, lower(rtrim(spelling, ' ')) AS name
    FROM (
        SELECT usage_date, unnest(['department', 'account', 'subscription']) AS org_level,
               unnest([department_id::VARCHAR, account_id::VARCHAR, subscription_guid]) AS org_id,
               unnest([department_name, account_name, subscription_name]) AS spelling
        FROM usage_records
    )
),
current_names AS (
    SELECT org_level, org_id, name, usage_date AS last_seen,
           min(spelling) OVER (PARTITION BY org_level, org_id, name) AS spelling
    FROM sightings
    QUALIFY row_number() OVER (PARTITION BY org_level, org_id ORDER BY usage_date DESC, name) = 1
)
