WITH spellings(word, flag) AS (VALUES ('1', true), ('true', true), ('0', false), ('false', false))
SELECT row_id, transaction_id,
       if(list_contains(omitted_columns, 'billing_address'), NULL, billing_address) AS billing_address,
       if(list_contains(omitted_columns, 'shipping_address'), NULL, shipping_address) AS shipping_address,
       if(list_contains(omitted_columns, 'fraud_flag'), false, f.flag) AS fraud_flag,
       if(list_contains(omitted_columns, 'fraud_alert_sent'), false, a.flag) AS fraud_alert_sent,
       if(list_contains(omitted_columns, 'created_at'), received_at, created_at) AS created_at,
       if(list_contains(omitted_columns, 'updated_at'), received_at, updated_at) AS updated_at
FROM staged_transactions s
LEFT JOIN spellings f ON f.word = lower(trim(s.fraud_flag, ' '))
LEFT JOIN spellings a ON a.word = lower(trim(s.fraud_alert_sent, ' '))
