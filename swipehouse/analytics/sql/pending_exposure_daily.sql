WITH days AS (
    SELECT unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM transaction_changes
), grid AS (
    SELECT day, unnest((SELECT list(DISTINCT issuer_bank_name) FROM transaction_changes)) AS issuer_bank_name
    FROM days
), pending AS (
    SELECT day, issuer_bank_name, transaction_amount::DECIMAL(18, 2) AS amount
    FROM days JOIN transaction_changes ON changed_at::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, transaction_id ORDER BY change_id DESC) = 1
        AND op != 'delete' AND transaction_status = 'Pending'
)
SELECT day, issuer_bank_name, count(amount) AS pending_count,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS pending_amount
FROM grid LEFT JOIN pending USING (day, issuer_bank_name)
GROUP BY ALL
