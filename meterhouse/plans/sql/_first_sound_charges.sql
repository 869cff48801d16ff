-- uses: month_fetches
first_sound_charges AS (
    SELECT export_charges.*
    FROM export_charges JOIN month_fetches USING (export_id)
    WHERE date_trunc('month', usage_date) = month_fetches.billing_month
),
failed_months AS (SELECT billing_month FROM month_fetches WHERE outcome IN ('refused', 'exhausted'))
