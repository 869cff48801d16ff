-- uses: screened_feed
counting_rows AS (
    SELECT *
    FROM screened_feed
    SEMI JOIN (
        SELECT usage_date, batch_id FROM batch_days
        QUALIFY 1 = row_number() OVER (
            PARTITION BY usage_date ORDER BY fetched_at DESC, batch_id DESC)
    ) USING (usage_date, batch_id)
)
