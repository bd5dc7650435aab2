WITH cards AS (
    SELECT strftime(transaction_date, '%Y-%m') AS month, card_type, card_number,
           sum(transaction_amount::DECIMAL(18, 2))::DECIMAL(18, 2) AS total_spent, count(*) AS transaction_count
    FROM card_transactions
    WHERE transaction_status = 'Completed'
    GROUP BY ALL
)
SELECT month, card_type,
       (row_number() OVER (peers ORDER BY total_spent DESC, card_number))::INT AS position,
       card_number, total_spent, transaction_count,
       total_spent::DOUBLE / nullif(sum(total_spent) OVER peers, 0) AS spend_share
FROM cards
WINDOW peers AS (PARTITION BY month, card_type)
QUALIFY position <= 10
