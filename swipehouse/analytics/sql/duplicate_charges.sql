SELECT transaction_id, card_number, merchant_id, transaction_amount,
       lag(transaction_id) OVER alike AS previous_id,
       epoch(transaction_date - lag(transaction_date) OVER alike) AS gap_seconds
FROM card_transactions
WHERE transaction_type = 'Purchase' AND transaction_status = 'Completed'
WINDOW alike AS (PARTITION BY card_number, merchant_id, transaction_amount ORDER BY transaction_date, transaction_id)
QUALIFY gap_seconds <= 300
