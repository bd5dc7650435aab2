WITH cards AS (
    SELECT strftime(transaction_date, '%Y-%m') AS month, card_number,
           sum(transaction_amount::DECIMAL(18, 2))::DECIMAL(18, 2) AS spent
    FROM card_transactions
    GROUP BY ALL
), banded AS (
    SELECT *, (1 + 10 * (row_number() OVER (peers ORDER BY spent DESC) - 1) // count(*) OVER peers)::INT AS decile
    FROM cards
    WINDOW peers AS (PARTITION BY month)
)
SELECT month, decile, count(*) AS cards, sum(spent)::DECIMAL(18, 2) AS total_spent,
       min(spent) AS min_card_spent, max(spent) AS max_card_spent,
       (sum(sum(spent)) OVER (PARTITION BY month ORDER BY decile))::DOUBLE
           / nullif(sum(sum(spent)) OVER (PARTITION BY month), 0) AS cumulative_share
FROM banded
GROUP BY month, decile
