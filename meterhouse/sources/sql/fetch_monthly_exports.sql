-- uses: month_fetches
SELECT f.billing_month, outcome, attempt AS attempts, f.export_id,
       count(c.line_no) AS records, coalesce(sum(c.cost), 0) AS cost
FROM month_fetches f
LEFT JOIN export_charges c
    ON c.export_id = f.export_id AND date_trunc('month', c.usage_date) = f.billing_month
WHERE f.billing_month BETWEEN DATE '2023-05-01' AND DATE '2024-05-01'
GROUP BY ALL
