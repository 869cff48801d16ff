-- uses: folded_records, visible_tags
WITH teams AS (
    SELECT subscription_guid, usage_month, coalesce(value, '') AS team, sum(cost) AS direct_cost
    FROM folded_records LEFT JOIN (FROM visible_tags WHERE name = 'team') USING (record_id)
    GROUP BY ALL
),
pooled AS (
    SELECT *, coalesce(sum(direct_cost) FILTER (team = '') OVER bill, 0)::DOUBLE AS pool,
           (sum(direct_cost) FILTER (team <> '' AND direct_cost > 0) OVER bill)::DOUBLE AS receiving
    FROM teams
    WINDOW bill AS (PARTITION BY subscription_guid, usage_month)
)
SELECT subscription_guid, usage_month, team, direct_cost,
       CASE
           WHEN team <> '' AND direct_cost > 0 THEN pool * direct_cost::DOUBLE / receiving
           WHEN team = '' AND receiving > 0 THEN -pool
           ELSE 0
       END AS allocated_cost
FROM pooled
