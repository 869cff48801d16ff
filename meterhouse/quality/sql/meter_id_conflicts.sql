-- uses: folded_records
SELECT meter_id, meter_category, meter_subcategory, meter_name, meter_region,
       count(*) OVER (PARTITION BY meter_id) AS descriptions,
       min(usage_date) AS first_seen, max(usage_date) AS last_seen,
       count(*) AS records, sum(cost) AS cost
FROM folded_records
GROUP BY meter_id, meter_category, meter_subcategory, meter_name, meter_region
QUALIFY descriptions > 1
