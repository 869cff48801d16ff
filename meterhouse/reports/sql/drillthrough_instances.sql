-- uses: folded_records
SELECT instance_id FROM folded_records
WHERE usage_year = 2023 AND quarter_name = 'Q4' AND place = 'northvale'
