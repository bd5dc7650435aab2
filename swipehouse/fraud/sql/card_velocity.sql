SELECT transaction_id, card_number,
       count(*) OVER last_hour AS count_1h,
       count(*) OVER last_day AS count_24h,
       (sum(transaction_amount::DECIMAL(18, 2)) OVER last_day)::DECIMAL(18, 2) AS amount_24h,
       epoch(transaction_date - lag(transaction_date) OVER in_order) AS seconds_since_previous
FROM card_transactions
WINDOW in_order AS (PARTITION BY card_number ORDER BY transaction_date, transaction_id),
       last_hour AS (PARTITION BY card_number ORDER BY epoch_us(transaction_date) RANGE 3599999999 PRECEDING),
       last_day AS (PARTITION BY card_number ORDER BY epoch_us(transaction_date) RANGE 86399999999 PRECEDING)
