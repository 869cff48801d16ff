WITH calendar AS (
    SELECT subscription_guid,
           unnest(generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY))::DATE
               AS usage_date
    FROM usage_records
    GROUP BY subscription_guid
),
daily AS (
    SELECT subscription_guid, usage_date, coalesce(sum(cost), 0) AS cost
    FROM calendar LEFT JOIN usage_records USING (subscription_guid, usage_date)
    GROUP BY ALL
)
SELECT *,
       sum(cost) OVER (PARTITION BY subscription_guid, last_day(usage_date) ORDER BY usage_date)
           AS month_to_date,
       sum(cost) OVER (PARTITION BY subscription_guid, year(usage_date) ORDER BY usage_date)
           AS year_to_date,
       sum(cost) OVER (
           PARTITION BY subscription_guid ORDER BY usage_date RANGE INTERVAL 6 DAYS PRECEDING
       ) AS trailing_7_days
FROM daily
