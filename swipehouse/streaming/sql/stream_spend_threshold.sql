WITH running AS (
    SELECT card_number, strftime(transaction_date, '%Y-%m') AS month, transaction_id, transaction_date,
           (sum(transaction_amount::DECIMAL(18, 2)) OVER in_order)::DECIMAL(18, 2) AS spent_so_far
    FROM card_transactions
    WHERE transaction_status = 'Completed'
    WINDOW in_order AS (PARTITION BY card_number, month ORDER BY transaction_date, transaction_id)
)
SELECT * FROM running
WHERE spent_so_far >= 1000
QUALIFY row_number() OVER (PARTITION BY card_number, month ORDER BY transaction_date, transaction_id) = 1
