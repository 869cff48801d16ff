-- uses: resource_groups, current_names
SELECT department_id, d.spelling AS department_name, account_id, a.spelling AS account_name,
       subscription_guid, s.spelling AS subscription_name,
       s.spelling || ' (' || subscription_guid || ')' AS subscription_label,
       resource_group, resource_group_key
FROM resource_groups
JOIN current_names d ON d.org_level = 'department' AND d.org_id = department_id::VARCHAR
JOIN current_names a ON a.org_level = 'account' AND a.org_id = account_id::VARCHAR
JOIN current_names s ON s.org_level = 'subscription' AND s.org_id = subscription_guid
