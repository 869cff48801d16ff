-- uses: export_charges
month_attempts AS (
    SELECT m.billing_month::DATE AS billing_month, a.attempt::INTEGER AS attempt, e.export_id,
           CASE
               WHEN e.export_id IS NULL OR e.http_status = 404 THEN 'not_found'
               WHEN e.http_status IN (400, 401) THEN 'refused'
               WHEN e.export_id IN (SELECT export_id FROM sound_exports) THEN 'ok'
               WHEN a.attempt = 3 THEN 'exhausted'
           END AS outcome
    FROM generate_series(DATE '2000-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) m(billing_month)
    JOIN LATERAL (SELECT unnest([1, 2, 3]) AS attempt) a ON true
    LEFT JOIN billing_exports e ON e.billing_month = m.billing_month AND e.attempt = a.attempt
),
month_fetches AS (
    SELECT billing_month, outcome, attempt, CASE WHEN outcome = 'ok' THEN export_id END AS export_id
    FROM month_attempts
    WHERE outcome IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY billing_month ORDER BY attempt) = 1
)
