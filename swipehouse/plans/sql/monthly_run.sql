WITH taken AS (
    SELECT 'all_transactions' AS report, * FROM card_transactions
    UNION ALL
    SELECT 'completed_transactions', * FROM card_transactions WHERE transaction_status = 'Completed'
)
SELECT report, card_number,
       * EXCLUDE (report, card_number) REPLACE (upper(transaction_status) AS transaction_status),
       sum(transaction_amount) OVER card AS total_spent,
       count(*) OVER card AS transaction_count,
       avg(transaction_amount) OVER card AS avg_transaction_amount,
       2025 AS year, 12 AS month
FROM taken
WHERE strftime(transaction_date, '%Y-%m') = '2025-12'
WINDOW card AS (PARTITION BY report, card_number)
