WITH taken AS (
    SELECT 'all_transactions' AS report, * FROM warehouse_transactions
    UNION ALL
    SELECT 'completed_transactions', * FROM warehouse_transactions WHERE transaction_status = 'Completed'
), per_run AS (
    SELECT attempt_id, report, date_trunc('month', transaction_date) AS period, card_number,
           count(*) AS written,
           sum(transaction_amount) AS spent,
           count(transaction_id) AS ids,
           avg(transaction_amount) AS mean
    FROM workflow_runs
    JOIN taken ON date_trunc('month', transaction_date) = date_trunc('month', started_at) - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT report, year(period)::INT AS year, month(period)::INT AS month, card_number,
       sum(written)::BIGINT AS stored_rows,
       if(card_number IS NULL, NULL, any_value(spent)) AS total_spent,
       if(card_number IS NULL, NULL, any_value(ids)) AS transaction_count,
       if(card_number IS NULL, NULL, any_value(mean)) AS avg_transaction_amount
FROM per_run
GROUP BY report, period, card_number
