-- uses: folded_records
SELECT place AS location_folded, min(usage_location) AS usage_location
FROM folded_records
GROUP BY ALL
