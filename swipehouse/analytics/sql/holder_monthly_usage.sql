SELECT strftime(transaction_date, '%Y-%m') AS month, card_holder_name, billing_address,
       count(DISTINCT card_number) AS card_count,
       sum(transaction_amount) AS total_spent,
       count(*) AS transaction_count,
       avg(transaction_amount) AS avg_transaction_amount
FROM card_transactions
GROUP BY ALL
