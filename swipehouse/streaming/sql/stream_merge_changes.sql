WITH newest AS (
    SELECT * FROM transaction_changes
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id DESC) = 1
), merged AS (
    SELECT * FROM card_transactions WHERE transaction_id NOT IN (SELECT transaction_id FROM newest)
    UNION ALL
    SELECT * EXCLUDE (change_id, op, changed_at) FROM newest WHERE op != 'delete'
)
SELECT *, year(transaction_date)::INT AS year, month(transaction_date)::INT AS month
FROM merged
