SELECT f.transaction_id, f.card_number, f.transaction_date, f.transaction_amount,
       (DATE '2026-01-15' - f.transaction_date::DATE)::INT AS waiting_days,
       count(later.transaction_id) AS later_count,
       coalesce(sum(later.transaction_amount::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS later_amount
FROM card_transactions f
LEFT JOIN (SELECT * FROM card_transactions WHERE transaction_status = 'Completed') later
       ON later.card_number = f.card_number AND later.transaction_date > f.transaction_date
WHERE f.fraud_flag AND f.fraud_alert_sent IS NOT TRUE
GROUP BY 1, 2, 3, 4
