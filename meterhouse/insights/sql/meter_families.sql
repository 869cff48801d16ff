-- uses: folded_records
WITH RECURSIVE pairings AS (
    SELECT meter_id, [meter_category, meter_subcategory, meter_name] AS meter, sum(cost) AS cost
    FROM folded_records
    GROUP BY ALL
),
reached(meter_id, origin) AS (
    SELECT meter_id, meter_id FROM pairings
    UNION
    SELECT other.meter_id, origin
    FROM reached JOIN pairings own USING (meter_id) JOIN pairings other USING (meter)
)
SELECT meter_id, meter[1] AS meter_category, meter[2] AS meter_subcategory, meter[3] AS meter_name,
       family_id, count(DISTINCT meter_id) OVER members AS family_ids,
       count(DISTINCT meter) OVER members AS family_meters, sum(cost) OVER members AS family_cost
FROM pairings
JOIN (SELECT meter_id, min(origin) AS family_id FROM reached GROUP BY ALL) USING (meter_id)
WINDOW members AS (PARTITION BY family_id)
