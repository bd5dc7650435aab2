WITH marked AS (
    SELECT *, transaction_date > lag(transaction_date) OVER in_order + INTERVAL 30 MINUTES AS starts
    FROM card_transactions
    WINDOW in_order AS (PARTITION BY card_number ORDER BY transaction_date, transaction_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY card_number ORDER BY transaction_date) AS session_no
    FROM marked
)
SELECT card_number, min(transaction_date) AS session_start, max(transaction_date) AS session_end,
       count(*) AS transaction_count, sum(transaction_amount::DECIMAL(18, 2))::DECIMAL(18, 2) AS total_spent
FROM numbered
GROUP BY card_number, session_no
