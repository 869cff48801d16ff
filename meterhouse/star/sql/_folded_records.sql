folded_records AS (
    SELECT * REPLACE (
        lower(rtrim(meter_category, ' ')) AS meter_category,
        lower(rtrim(meter_subcategory, ' ')) AS meter_subcategory,
        lower(rtrim(meter_name, ' ')) AS meter_name,
        lower(rtrim(meter_region, ' ')) AS meter_region,
        lower(rtrim(resource_group, ' ')) AS resource_group
    ),
    lower(rtrim(instance_id, ' ')) AS resource,
    lower(rtrim(usage_location, ' ')) AS place,
    date_trunc('month', usage_date)::DATE AS usage_month,
    year(usage_date)::INTEGER AS usage_year,
    'Q' || quarter(usage_date) AS quarter_name,
    strftime(usage_date, 'M%m') AS month_name,
    printf('W%02d', strftime(usage_date, '%U')::INTEGER + 1
        - strftime(date_trunc('year', usage_date), '%U')::INTEGER) AS week_name,
    strftime(usage_date, '%Y M%m') AS year_month
    FROM usage_records
)
