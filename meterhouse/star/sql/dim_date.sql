-- uses: folded_records
SELECT DISTINCT usage_date, usage_year, month_name, quarter_name, week_name,
       usage_year || ' ' || quarter_name AS year_quarter, year_month,
       usage_year || ' ' || week_name AS year_week, isodow(usage_date)::INTEGER AS weekday_no
FROM folded_records
