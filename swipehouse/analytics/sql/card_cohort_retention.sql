WITH completed AS (
    SELECT *, date_trunc('month', min(transaction_date) OVER (PARTITION BY card_id)) AS cohort
    FROM card_transactions
    WHERE transaction_status = 'Completed'
), sizes AS (
    SELECT cohort, count(DISTINCT card_id) AS cohort_cards FROM completed GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, transaction_date)::INT AS months_since,
       cohort_cards,
       count(DISTINCT card_id) AS active_cards,
       active_cards / cohort_cards AS retention,
       sum(transaction_amount::DECIMAL(18, 2))::DECIMAL(18, 2) AS total_spent
FROM completed JOIN sizes USING (cohort)
GROUP BY 1, 2, 3
