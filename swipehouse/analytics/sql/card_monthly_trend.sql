WITH totals AS (
    SELECT card_number, date_trunc('month', transaction_date) AS period,
           sum(transaction_amount::DECIMAL(18, 2)) AS spent
    FROM card_transactions
    GROUP BY ALL
), calendar AS (
    SELECT card_number,
           unnest(generate_series(min(period), (SELECT max(period) FROM totals), INTERVAL 1 MONTH)) AS period
    FROM totals
    GROUP BY card_number
), filled AS (
    SELECT card_number, period, coalesce(spent, 0)::DECIMAL(18, 2) AS total_spent
    FROM calendar LEFT JOIN totals USING (card_number, period)
)
SELECT card_number, strftime(period, '%Y-%m') AS month, total_spent,
       lag(total_spent) OVER card AS previous_spent,
       (total_spent - previous_spent)::DOUBLE / nullif(previous_spent, 0) AS change_ratio,
       avg(total_spent) OVER (card ROWS 2 PRECEDING) AS moving_average
FROM filled
WINDOW card AS (PARTITION BY card_number ORDER BY period)
