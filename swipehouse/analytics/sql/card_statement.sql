WITH months AS (
    SELECT card_number, strftime(transaction_date, '%Y-%m') AS month,
           sum(if(transaction_type = 'Purchase', amount, 0))::DECIMAL(18, 2) AS purchases,
           sum(if(transaction_type = 'Withdrawal', amount, 0))::DECIMAL(18, 2) AS withdrawals,
           sum(if(transaction_type = 'Refund', amount, 0))::DECIMAL(18, 2) AS refunds,
           sum(if(transaction_type = 'Refund', -amount, amount))::DECIMAL(18, 2) AS net_spent
    FROM (SELECT *, transaction_amount::DECIMAL(18, 2) AS amount FROM card_transactions)
    WHERE transaction_status = 'Completed' AND transaction_type IN ('Purchase', 'Withdrawal', 'Refund')
    GROUP BY ALL
)
SELECT card_number, month,
       coalesce(sum(net_spent) OVER earlier, 0)::DECIMAL(18, 2) AS opening_balance,
       purchases, withdrawals, refunds, net_spent,
       (opening_balance + net_spent)::DECIMAL(18, 2) AS closing_balance
FROM months
WINDOW earlier AS (PARTITION BY card_number ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
