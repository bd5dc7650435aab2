WITH inserts AS (
    SELECT DISTINCT change_id, transaction_id, card_number, transaction_date, transaction_amount
    FROM transaction_changes
    WHERE op = 'insert'
), usage AS (
    SELECT card_number, date_trunc('month', transaction_date) + INTERVAL 1 MONTH AS next_month,
           sum(transaction_amount) AS total_spent,
           count(*) AS transaction_count,
           avg(transaction_amount) AS avg_transaction_amount
    FROM card_transactions
    GROUP BY ALL
)
SELECT i.*, u.* EXCLUDE (card_number, next_month)
FROM inserts i
LEFT JOIN usage u ON u.card_number = i.card_number AND u.next_month = date_trunc('month', i.transaction_date)
