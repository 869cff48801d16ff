-- uses: counting_rows
SELECT usage_date, subscription_guid, batch_id, count(*) AS records, sum(cost) AS cost,
       sum(consumed_quantity) AS quantity
FROM counting_rows
GROUP BY ALL
