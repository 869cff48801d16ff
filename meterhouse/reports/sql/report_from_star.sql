-- uses: named_records, visible_tags
WITH selected AS (
    SELECT 'places' AS report, * FROM named_records
    WHERE usage_date BETWEEN DATE '2023-10-01' AND DATE '2023-12-31'
      AND lower(rtrim(usage_location, ' ')) IN ('northvale', 'eastmarsh')
    UNION ALL
    SELECT 'week', * FROM named_records
    WHERE usage_date BETWEEN DATE '2024-01-07' AND DATE '2024-01-13' AND record_id IN (
        SELECT record_id FROM visible_tags
        WHERE (name, value) IN (('env', 'prod'), ('team', 'heron')))
    UNION ALL
    SELECT 'department', * FROM named_records WHERE department_name = 'logistics'
)
SELECT report,
       (3 - bit_count(grouping(meter_category, meter_subcategory, meter_name)))::INTEGER AS depth,
       meter_category, meter_subcategory, meter_name,
       coalesce(sum(cost), 0) AS cost, coalesce(sum(consumed_quantity), 0) AS quantity,
       count(record_id) AS records, count(DISTINCT resource) AS instances
FROM (VALUES ('places'), ('week'), ('department')) reports(report) LEFT JOIN selected USING (report)
GROUP BY report, ROLLUP (meter_category, meter_subcategory, meter_name)
HAVING records > 0 OR depth = 0
