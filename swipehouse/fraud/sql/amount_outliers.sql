WITH centred AS (
    SELECT transaction_id, card_number, amount, (amount * 100)::DOUBLE AS cents, median(cents) OVER card AS middle
    FROM (SELECT *, transaction_amount::DECIMAL(18, 2) AS amount FROM card_transactions)
    WINDOW card AS (PARTITION BY card_number)
    QUALIFY count(*) OVER card >= 10
), spread AS (
    SELECT *, median(abs(cents - middle)) OVER (PARTITION BY card_number) AS deviation FROM centred
)
SELECT transaction_id, card_number, amount, middle / 100 AS median_amount, deviation / 100 AS median_deviation,
       (cents - middle) / deviation AS score
FROM spread
WHERE deviation > 0 AND cents - middle > 5 * deviation
