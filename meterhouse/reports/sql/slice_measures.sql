-- uses: named_records
SELECT usage_year || ' ' || quarter_name AS year_quarter, meter_category, usage_location,
       sum(cost) AS cost, sum(consumed_quantity) AS quantity,
       count(*) AS records, count(DISTINCT resource) AS instances
FROM named_records
WHERE meter_category IN ('compute', 'storage', 'network')
  AND place IN ('northvale', 'eastmarsh', 'îlebrume')
  AND isodow(usage_date) <= 5
  AND department_name <> 'unassigned'
GROUP BY ALL
