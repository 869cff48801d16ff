SELECT column_name, folded_value, canonical, count(DISTINCT spelling) AS spellings,
       count(*) AS records, count(*) FILTER (spelling <> canonical) AS other_records
FROM (
    SELECT column_name, spelling, lower(rtrim(spelling, ' ')) AS folded_value,
           min(spelling) OVER (PARTITION BY column_name, folded_value) AS canonical
    FROM usage_records
    UNPIVOT (spelling FOR column_name IN (usage_location, resource_group, instance_id))
)
GROUP BY ALL
HAVING spellings > 1
