SELECT subscription_guid, department_id, account_id,
       lower(rtrim(subscription_name, ' ')) AS subscription_name,
       min(usage_date) AS first_seen, max(usage_date) AS last_seen,
       count(DISTINCT usage_date) AS active_days, count(*) AS records, sum(cost) AS cost,
       bool_or(usage_date = latest) AS is_current
FROM (SELECT *, max(usage_date) OVER (PARTITION BY subscription_guid) AS latest FROM usage_records)
GROUP BY ALL
