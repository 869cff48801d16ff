-- uses: first_sound_charges, stored
WITH start_1 AS (
    SELECT least(DATE '2024-03-06', coalesce(max(usage_date) - 2, DATE '2023-06-01')) FROM stored
),
run_1 AS (
    SELECT usage_date, cost, tag_rows, 1 AS loaded_by FROM first_sound_charges
    WHERE usage_date BETWEEN (FROM start_1) AND least(last_day((FROM start_1)), DATE '2024-03-09')
      AND NOT EXISTS (
          FROM failed_months
          WHERE billing_month BETWEEN date_trunc('month', (FROM start_1)) AND usage_date)
),
after_1 AS (
    SELECT usage_date, cost, tag_rows, 0 AS loaded_by FROM stored
    WHERE usage_date NOT BETWEEN (FROM start_1) AND DATE '2024-03-09'
       OR last_day(usage_date) NOT IN (SELECT last_day(usage_date) FROM run_1)
    UNION ALL
    SELECT * FROM run_1
),
start_2 AS (
    SELECT least(DATE '2024-03-07', coalesce(max(usage_date) - 2, DATE '2023-06-01')) FROM after_1
),
run_2 AS (
    SELECT usage_date, cost, tag_rows, 2 AS loaded_by FROM first_sound_charges
    WHERE usage_date BETWEEN (FROM start_2) AND DATE '2024-03-10'
      AND NOT EXISTS (
          FROM failed_months
          WHERE billing_month BETWEEN date_trunc('month', (FROM start_2)) AND usage_date)
)
SELECT usage_date, loaded_by, count(*) AS records, sum(cost) AS cost,
       sum(tag_rows)::BIGINT AS tag_rows
FROM (
    SELECT * FROM after_1
    WHERE usage_date NOT BETWEEN (FROM start_2) AND DATE '2024-03-10'
       OR last_day(usage_date) NOT IN (SELECT last_day(usage_date) FROM run_2)
    UNION ALL
    SELECT * FROM run_2
)
GROUP BY ALL
