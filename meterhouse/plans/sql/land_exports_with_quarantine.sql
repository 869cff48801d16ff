-- uses: export_charges
SELECT export_id, billing_month, count(line_no) AS lines_read, count(reason) AS quarantined,
       count(*) FILTER (reason IS NULL AND NOT lands) AS skipped,
       count(*) FILTER (lands) AS landed,
       coalesce(sum(cost) FILTER (lands), 0) AS cost,
       coalesce(sum(tag_rows) FILTER (lands), 0)::BIGINT AS tag_rows
FROM (
    SELECT *, reason IS NULL AND date_trunc('month', usage_date) = billing_month AS lands
    FROM billing_exports LEFT JOIN export_charges USING (export_id)
    WHERE http_status = 200
)
GROUP BY ALL
