WITH charges AS (
    SELECT card_number, merchant_id, transaction_amount::DECIMAL(18, 2) AS amount,
           date_trunc('month', transaction_date) AS period
    FROM card_transactions
    WHERE transaction_type = 'Purchase' AND transaction_status = 'Completed'
), runs AS (
    SELECT *, period - to_months((dense_rank() OVER series)::INT) AS run
    FROM charges
    WINDOW series AS (PARTITION BY card_number, merchant_id, amount ORDER BY period)
)
SELECT card_number, merchant_id, amount,
       strftime(min(period), '%Y-%m') AS first_month, strftime(max(period), '%Y-%m') AS last_month,
       count(DISTINCT period)::INT AS months, count(*) AS charges
FROM runs
GROUP BY card_number, merchant_id, amount, run
HAVING months >= 3
