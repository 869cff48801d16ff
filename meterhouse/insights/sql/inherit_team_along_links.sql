-- uses: resource_links
WITH RECURSIVE own AS (
    SELECT resource, value AS team
    FROM folded_records JOIN visible_tags USING (record_id)
    WHERE name = 'team' AND value <> '' AND resource <> ''
    QUALIFY row_number() OVER (PARTITION BY resource ORDER BY usage_date DESC, value) = 1
),
reached(resource, team, hops) USING KEY (resource) AS (
    SELECT resource, team, 0 FROM own
    UNION ALL
    SELECT b, min(team), min(hops) + 1
    FROM reached JOIN links ON a = resource
    WHERE b NOT IN (SELECT resource FROM recurring.reached)
    GROUP BY b
)
SELECT resource AS instance_id, team, hops, cost FROM resources LEFT JOIN reached USING (resource)
