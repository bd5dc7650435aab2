SELECT transaction_id, card_number, transaction_date,
       row_number() OVER overall AS sequence_no,
       (sum(transaction_amount::DECIMAL(18, 2)) OVER in_month)::DECIMAL(18, 2) AS month_to_date,
       (sum(transaction_amount::DECIMAL(18, 2)) OVER overall)::DECIMAL(18, 2) AS spent_to_date
FROM card_transactions
WINDOW overall AS (PARTITION BY card_number ORDER BY transaction_date, transaction_id),
       in_month AS (PARTITION BY card_number, date_trunc('month', transaction_date)
                    ORDER BY transaction_date, transaction_id)
