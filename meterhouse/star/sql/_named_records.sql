-- uses: folded_records, current_names
named_records AS (
    SELECT r.* REPLACE (
               d.name AS department_name, a.name AS account_name, s.name AS subscription_name,
               min(usage_location) OVER (PARTITION BY place) AS usage_location
           ),
           s.name || ' (' || subscription_guid || ')' AS subscription_label
    FROM folded_records r
    JOIN current_names d ON d.org_level = 'department' AND d.org_id = department_id::VARCHAR
    JOIN current_names a ON a.org_level = 'account' AND a.org_id = account_id::VARCHAR
    JOIN current_names s ON s.org_level = 'subscription' AND s.org_id = subscription_guid
)
