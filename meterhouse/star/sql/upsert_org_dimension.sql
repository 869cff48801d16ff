WITH states AS (
    SELECT *, 'before' AS state FROM usage_records
    UNION ALL BY NAME
    SELECT *, 'after' AS state FROM usage_records
    WHERE usage_date NOT BETWEEN DATE '2024-02-12' AND DATE '2024-02-29'
    UNION ALL BY NAME
    SELECT *, 'after' AS state FROM usage_stage
    WHERE usage_date BETWEEN DATE '2024-02-12' AND DATE '2024-02-29'
),
members AS (
    SELECT DISTINCT state, department_id, account_id, subscription_guid,
           lower(rtrim(resource_group, ' ')) AS resource_group,
           first(lower(rtrim(department_name, ' '))) OVER (
               PARTITION BY state, department_id
               ORDER BY usage_date DESC, lower(rtrim(department_name, ' '))) AS department_name,
           first(lower(rtrim(account_name, ' '))) OVER (
               PARTITION BY state, account_id
               ORDER BY usage_date DESC, lower(rtrim(account_name, ' '))) AS account_name,
           first(lower(rtrim(subscription_name, ' '))) OVER (
               PARTITION BY state, subscription_guid
               ORDER BY usage_date DESC, lower(rtrim(subscription_name, ' '))) AS subscription_name
    FROM states
)
SELECT department_id, account_id, subscription_guid, resource_group,
       arg_min(department_name, state) AS department_name,
       arg_min(account_name, state) AS account_name,
       arg_min(subscription_name, state) AS subscription_name,
       CASE
           WHEN max(state) = 'after' THEN 'insert'
           WHEN min(state) = 'before' THEN 'delete'
           WHEN count(DISTINCT [department_name, account_name, subscription_name]) > 1 THEN 'update'
           ELSE 'unchanged'
       END AS change_type
FROM members
GROUP BY department_id, account_id, subscription_guid, resource_group
