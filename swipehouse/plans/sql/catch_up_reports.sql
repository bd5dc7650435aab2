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
       year(transaction_date)::INT AS year, month(transaction_date)::INT AS month
FROM taken
WHERE transaction_date < TIMESTAMP '2026-01-01'
  AND date_trunc('month', transaction_date) + INTERVAL 1 MONTH
      NOT IN (SELECT date_trunc('month', started_at) FROM workflow_runs)
WINDOW card AS (PARTITION BY report, card_number, date_trunc('month', transaction_date))
