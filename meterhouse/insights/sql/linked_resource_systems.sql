-- uses: resource_links
WITH RECURSIVE reached(resource, origin) AS (
    SELECT resource, resource FROM resources
    UNION
    SELECT b, origin FROM reached JOIN links ON a = resource WHERE origin < b
)
SELECT resource AS instance_id, system_id, count(*) OVER members AS system_size,
       sum(cost) OVER members AS system_cost
FROM resources
JOIN (SELECT resource, min(origin) AS system_id FROM reached GROUP BY ALL) USING (resource)
WINDOW members AS (PARTITION BY system_id)
