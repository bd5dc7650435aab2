WITH due AS (
    SELECT 'all_transactions' AS report, * FROM card_transactions
    UNION ALL
    SELECT 'completed_transactions', * FROM card_transactions WHERE transaction_status = 'Completed'
), expected AS (
    SELECT * REPLACE (upper(transaction_status) AS transaction_status),
           sum(transaction_amount) OVER card AS total_spent, count(*) OVER card AS transaction_count,
           avg(transaction_amount) OVER card AS avg_transaction_amount,
           year(transaction_date)::INT AS year, month(transaction_date)::INT AS month
    FROM due
    WHERE transaction_date < TIMESTAMP '2026-01-01'
    WINDOW card AS (PARTITION BY report, card_number, date_trunc('month', transaction_date))
), both_sides AS (
    SELECT true AS is_stored, * FROM published_reports UNION ALL BY NAME SELECT false AS is_stored, * FROM expected
), versions AS (
    SELECT * EXCLUDE (is_stored, total_spent, transaction_count, avg_transaction_amount),
           count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS expected_rows,
           count(total_spent + transaction_count + avg_transaction_amount) = count(*)
           AND max(total_spent) - min(total_spent) <= 0.005 AND max(transaction_count) = min(transaction_count)
           AND max(avg_transaction_amount) - min(avg_transaction_amount) <= 0.005 AS measures_agree
    FROM both_sides GROUP BY ALL
)
SELECT report, year, month, sum(stored_rows)::BIGINT AS stored_rows, sum(expected_rows)::BIGINT AS expected_rows,
       CASE WHEN sum(stored_rows) = 0 THEN 'unpublished'
            WHEN sum(expected_rows) = 0 THEN 'orphaned'
            WHEN min(expected_rows) = 0 OR min(stored_rows) < max(stored_rows) OR NOT bool_and(measures_agree) THEN 'stale'
            WHEN min(stored_rows) > 1 THEN 'repeated'
            ELSE 'current' END AS state
FROM versions GROUP BY report, year, month
