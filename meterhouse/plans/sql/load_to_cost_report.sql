-- uses: first_sound_charges, visible_tags
WITH loaded AS (
    SELECT * FROM first_sound_charges
    WHERE usage_date BETWEEN DATE '2024-02-25' AND DATE '2024-03-09'
      AND NOT EXISTS (FROM failed_months WHERE billing_month IN ('2024-02-01', '2024-03-01'))
),
store AS (
    SELECT *,
           record_id IN (SELECT record_id FROM visible_tags WHERE name = 'env' AND value = 'prod')
               AS is_production
    FROM usage_records
    WHERE usage_date NOT BETWEEN DATE '2024-02-25' AND DATE '2024-03-09'
       OR last_day(usage_date) NOT IN (SELECT last_day(usage_date) FROM loaded)
    UNION ALL BY NAME
    SELECT *,
           EXISTS (
               FROM json_each(nullif(trim(tags), ''))
               WHERE lower(rtrim(key, ' ')) = 'env' AND lower(rtrim(value ->> '$', ' ')) = 'prod'
           ) AS is_production
    FROM loaded
),
names AS (
    SELECT department_id, lower(rtrim(department_name, ' ')) AS name
    FROM store
    QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY usage_date DESC, name) = 1
)
SELECT name AS department_name, strftime(usage_date, '%Y M%m') AS year_month,
       sum(cost) AS cost, sum(consumed_quantity) AS quantity, count(*) AS records,
       count(DISTINCT lower(rtrim(instance_id, ' '))) AS instances
FROM store JOIN names USING (department_id)
WHERE is_production
GROUP BY ALL
