SELECT '2025-12' AS month, card_number,
       count(*) AS total_transactions,
       sum(transaction_amount) AS total_spent,
       avg(transaction_amount) AS avg_transaction_amount
FROM card_transactions
WHERE strftime(transaction_date, '%Y-%m') = '2025-12'
GROUP BY card_number
ORDER BY total_spent DESC, card_number
