resource_groups AS (
    SELECT department_id, account_id, subscription_guid, min(resource_group) AS resource_group,
           upper(regexp_replace(
               md5(concat_ws(':', department_id, account_id, upper(subscription_guid), name)),
               '(..)(..)(..)(..)(..)(..)(..)(..)(.{4})', '\4\3\2\1-\6\5-\8\7-\9-'))
               AS resource_group_key
    FROM (SELECT *, lower(rtrim(resource_group, ' ')) AS name FROM usage_records)
    GROUP BY department_id, account_id, subscription_guid, name
)
