WITH spellings(word, flag) AS (VALUES ('1', true), ('true', true), ('0', false), ('false', false))
SELECT s.* EXCLUDE (received_at, omitted_columns) REPLACE (f.flag AS fraud_flag, a.flag AS fraud_alert_sent),
       year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
       (s.fraud_flag IS NOT NULL AND f.flag IS NULL)::INT
           + (s.fraud_alert_sent IS NOT NULL AND a.flag IS NULL)::INT AS unreadable_flags
FROM staged_transactions s
LEFT JOIN spellings f ON f.word = lower(trim(s.fraud_flag, ' '))
LEFT JOIN spellings a ON a.word = lower(trim(s.fraud_alert_sent, ' '))
