WITH newest AS (
    SELECT * FROM transaction_changes
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id DESC) = 1
), merged AS (
    SELECT * FROM card_transactions WHERE transaction_id NOT IN (SELECT transaction_id FROM newest)
    UNION ALL
    SELECT * EXCLUDE (change_id, op, changed_at) FROM newest WHERE op != 'delete'
)
SELECT strftime(transaction_date, '%Y-%m') AS month, card_number, count(*) AS transaction_count,
       sum(transaction_amount::DECIMAL(18, 2))::DECIMAL(18, 2) AS total_spent
FROM merged
WHERE transaction_status = 'Completed'
GROUP BY ALL
