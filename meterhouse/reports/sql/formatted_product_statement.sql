-- uses: folded_records
SELECT subscription_guid, year_month, lower(rtrim(product, ' ')) AS product,
       round(sum(cost), 2)::VARCHAR AS cost_text,
       round(sum(consumed_quantity), 2)::VARCHAR AS quantity_text,
       count(*)::VARCHAR AS records_text, count(DISTINCT resource)::VARCHAR AS instances_text
FROM folded_records
GROUP BY ALL
