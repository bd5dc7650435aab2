WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY card_number ORDER BY transaction_date, transaction_id) AS place
    FROM card_transactions
), failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY card_number ORDER BY place) AS streak
    FROM placed
    WHERE transaction_status = 'Failed'
), streaks AS (
    SELECT arg_min(transaction_id, place) AS first_transaction_id, card_number,
           min(transaction_date) AS started_at, max(transaction_date) AS ended_at,
           count(*) AS failures, count(DISTINCT merchant_id) AS merchants, max(place) + 1 AS next_place
    FROM failures
    GROUP BY card_number, streak
    HAVING count(*) >= 3
)
SELECT s.* EXCLUDE (next_place), p.transaction_id AS next_transaction_id, p.transaction_status AS next_status
FROM streaks s LEFT JOIN placed p ON p.card_number = s.card_number AND p.place = s.next_place
