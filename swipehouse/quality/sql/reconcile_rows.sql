WITH compared AS (
    SELECT coalesce(s.transaction_id, w.transaction_id) AS id,
           count(s.transaction_id) > 0 AS in_source,
           count(w.transaction_id) AS warehouse_rows,
           concat_ws(',',
               if(bool_or(s.card_id IS DISTINCT FROM w.card_id), 'card_id', NULL),
               if(bool_or(s.card_number IS DISTINCT FROM w.card_number), 'card_number', NULL),
               if(bool_or(s.card_holder_name IS DISTINCT FROM w.card_holder_name), 'card_holder_name', NULL),
               if(bool_or(s.card_type IS DISTINCT FROM w.card_type), 'card_type', NULL),
               if(bool_or(s.card_expiry IS DISTINCT FROM w.card_expiry), 'card_expiry', NULL),
               if(bool_or(s.cvv_code IS DISTINCT FROM w.cvv_code), 'cvv_code', NULL),
               if(bool_or(s.issuer_bank_name IS DISTINCT FROM w.issuer_bank_name), 'issuer_bank_name', NULL),
               if(bool_or(s.card_issuer_id IS DISTINCT FROM w.card_issuer_id), 'card_issuer_id', NULL),
               if(bool_or(s.transaction_amount IS DISTINCT FROM w.transaction_amount), 'transaction_amount', NULL),
               if(bool_or(s.transaction_date IS DISTINCT FROM w.transaction_date), 'transaction_date', NULL),
               if(bool_or(s.merchant_id IS DISTINCT FROM w.merchant_id), 'merchant_id', NULL),
               if(bool_or(s.transaction_status IS DISTINCT FROM w.transaction_status), 'transaction_status', NULL),
               if(bool_or(s.transaction_type IS DISTINCT FROM w.transaction_type), 'transaction_type', NULL),
               if(bool_or(s.payment_method IS DISTINCT FROM w.payment_method), 'payment_method', NULL),
               if(bool_or(s.card_country IS DISTINCT FROM w.card_country), 'card_country', NULL),
               if(bool_or(s.billing_address IS DISTINCT FROM w.billing_address), 'billing_address', NULL),
               if(bool_or(s.shipping_address IS DISTINCT FROM w.shipping_address), 'shipping_address', NULL),
               if(bool_or(s.fraud_flag IS DISTINCT FROM w.fraud_flag), 'fraud_flag', NULL),
               if(bool_or(s.fraud_alert_sent IS DISTINCT FROM w.fraud_alert_sent), 'fraud_alert_sent', NULL),
               if(bool_or(s.created_at IS DISTINCT FROM w.created_at), 'created_at', NULL),
               if(bool_or(s.updated_at IS DISTINCT FROM w.updated_at), 'updated_at', NULL)
           ) AS differences
    FROM card_transactions s
    FULL JOIN (SELECT * FROM warehouse_transactions WHERE transaction_id IS NOT NULL) w
           ON s.transaction_id = w.transaction_id
    GROUP BY 1
)
SELECT id AS transaction_id,
       CASE WHEN warehouse_rows = 0 THEN 'missing'
            WHEN NOT in_source THEN 'extra'
            WHEN differences != '' THEN 'changed'
            WHEN warehouse_rows > 1 THEN 'repeated' END AS finding,
       warehouse_rows,
       CASE WHEN finding = 'changed' THEN differences END AS changed_columns
FROM compared
WHERE finding IS NOT NULL
