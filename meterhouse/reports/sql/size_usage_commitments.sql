-- uses: folded_records
WITH daily AS (
    SELECT meter_category, meter_subcategory, meter_name,
           lower(rtrim(r.usage_location, ' ')) AS usage_location, usage_date,
           greatest(sum(consumed_quantity), 0) AS used, sum(cost) AS cost
    FROM folded_records r
    WHERE lower(rtrim(unit_of_measure, ' ')) = '1 hour'
      AND usage_date > (SELECT max(usage_date) - 90 FROM usage_records)
    GROUP BY ALL
),
trials AS (
    SELECT meter_category, meter_subcategory, meter_name, usage_location,
           sum(used) AS hours, sum(cost) AS cost, k AS reserved_hours,
           sum(least(used, k)) AS covered_hours, 63 * k + sum(greatest(used - k, 0)) AS paid
    FROM daily
    JOIN (SELECT DISTINCT * EXCLUDE (usage_date, used, cost), unnest([0, used]) AS k FROM daily)
        USING (meter_category, meter_subcategory, meter_name, usage_location)
    GROUP BY meter_category, meter_subcategory, meter_name, usage_location, k
)
SELECT * EXCLUDE (paid),
       covered_hours::DOUBLE / nullif(90 * reserved_hours::DOUBLE, 0) AS utilisation,
       CASE WHEN hours = 0 THEN 0 ELSE (hours - paid)::DOUBLE * cost::DOUBLE / hours::DOUBLE END
           AS saving
FROM trials
QUALIFY row_number() OVER (
    PARTITION BY meter_category, meter_subcategory, meter_name, usage_location
    ORDER BY paid, reserved_hours) = 1
