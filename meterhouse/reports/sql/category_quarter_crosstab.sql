-- uses: folded_records
SELECT subscription_guid, meter_category, usage_year,
       sum(cost) FILTER (quarter_name = 'Q1') AS cost_q1,
       sum(cost) FILTER (quarter_name = 'Q2') AS cost_q2,
       sum(cost) FILTER (quarter_name = 'Q3') AS cost_q3,
       sum(cost) FILTER (quarter_name = 'Q4') AS cost_q4,
       sum(cost) AS cost_total, count(DISTINCT resource) AS instances
FROM folded_records
GROUP BY ALL
