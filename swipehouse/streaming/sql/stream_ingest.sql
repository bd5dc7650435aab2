WITH spellings(word, flag) AS (VALUES ('1', true), ('true', true), ('0', false), ('false', false)),
accepted AS (
    SELECT * EXCLUDE (received_at, omitted_columns)
    FROM staged_transactions
    WHERE strlen(card_number) = 16
      AND COLUMNS(* EXCLUDE (omitted_columns, billing_address, shipping_address, fraud_flag, fraud_alert_sent,
                             created_at, updated_at)) IS NOT NULL
)
SELECT s.* REPLACE (f.flag AS fraud_flag, a.flag AS fraud_alert_sent),
       year(transaction_date)::INT AS year, month(transaction_date)::INT AS month
FROM accepted s
LEFT JOIN spellings f ON f.word = lower(trim(s.fraud_flag, ' '))
LEFT JOIN spellings a ON a.word = lower(trim(s.fraud_alert_sent, ' '))
