WITH newest AS (
    SELECT * FROM transaction_changes
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id DESC) = 1
), states AS (
    SELECT true AS is_old, * FROM card_transactions
    UNION ALL
    SELECT false, * FROM card_transactions WHERE transaction_id NOT IN (SELECT transaction_id FROM newest)
    UNION ALL
    SELECT false, * EXCLUDE (change_id, op, changed_at) FROM newest WHERE op != 'delete'
)
SELECT strftime(transaction_date, '%Y-%m') AS month, card_number,
       count(*) FILTER (is_old) AS count_before,
       count(*) FILTER (NOT is_old) AS count_after,
       sum(if(is_old, transaction_amount, 0)::DECIMAL(18, 2))::DECIMAL(18, 2) AS spent_before,
       sum(if(is_old, 0, transaction_amount)::DECIMAL(18, 2))::DECIMAL(18, 2) AS spent_after
FROM states
GROUP BY 1, 2
HAVING count_before != count_after OR spent_before != spent_after
