WITH usage AS (
    SELECT card_number,
           sum(transaction_amount) AS total_spent,
           count(transaction_id) AS transaction_count,
           avg(transaction_amount) AS avg_transaction_amount
    FROM warehouse_transactions
    GROUP BY card_number
)
SELECT t.card_number, t.* EXCLUDE (card_number), u.* EXCLUDE (card_number)
FROM card_transactions t LEFT JOIN usage u ON t.card_number = u.card_number
