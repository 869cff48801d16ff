-- uses: screened_feed
SELECT batch_id, usage_date, (row_number() OVER fetches)::INTEGER AS version_no,
       (fetched_at::DATE - usage_date)::INTEGER AS age_days, records, cost,
       records - lag(records) OVER fetches AS record_change,
       cost - lag(cost) OVER fetches AS cost_change,
       first(cost) OVER (PARTITION BY usage_date ORDER BY fetched_at DESC, batch_id DESC) - cost
           AS cost_to_come
FROM (
    SELECT batch_id, usage_date, fetched_at, count(row_id) AS records,
           coalesce(sum(cost), 0) AS cost
    FROM batch_days LEFT JOIN usage_feed USING (batch_id, usage_date)
    GROUP BY ALL
)
WINDOW fetches AS (PARTITION BY usage_date ORDER BY fetched_at, batch_id)
