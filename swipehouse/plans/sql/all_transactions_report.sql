SELECT card_number,
       * EXCLUDE (card_number, year, month) REPLACE (upper(transaction_status) AS transaction_status),
       if(card_number IS NULL, NULL, sum(transaction_amount) OVER card) AS total_spent,
       if(card_number IS NULL, NULL, count(transaction_id) OVER card) AS transaction_count,
       if(card_number IS NULL, NULL, avg(transaction_amount) OVER card) AS avg_transaction_amount,
       2025 AS year, 12 AS month
FROM warehouse_transactions
WHERE strftime(transaction_date, '%Y-%m') = '2025-12'
WINDOW card AS (PARTITION BY card_number)
