SELECT card_number,
       sum(transaction_amount) AS total_spent,
       count(transaction_id) AS transaction_count,
       avg(transaction_amount) AS avg_transaction_amount
FROM warehouse_transactions
GROUP BY card_number
