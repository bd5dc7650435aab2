SELECT strftime(transaction_date, '%Y-%m') AS month, card_number,
       count(*) AS total_transactions,
       sum(transaction_amount) AS total_spent,
       avg(transaction_amount) AS avg_transaction_amount
FROM card_transactions
GROUP BY ALL
