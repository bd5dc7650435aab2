WITH checked AS (
    SELECT row_id, transaction_id, concat_ws(',',
        CASE WHEN strlen(card_number) != 16 THEN 'card_length' END,
        CASE WHEN lower(trim(fraud_flag, ' ')) NOT IN ('0', '1', 'true', 'false')
                  AND list_contains(omitted_columns, 'fraud_flag') IS NOT TRUE
               OR lower(trim(fraud_alert_sent, ' ')) NOT IN ('0', '1', 'true', 'false')
                  AND list_contains(omitted_columns, 'fraud_alert_sent') IS NOT TRUE THEN 'flag' END,
        CASE WHEN transaction_id IS NULL OR card_id IS NULL OR card_number IS NULL OR card_holder_name IS NULL
               OR card_type IS NULL OR card_expiry IS NULL OR cvv_code IS NULL OR issuer_bank_name IS NULL
               OR card_issuer_id IS NULL OR transaction_amount IS NULL OR transaction_date IS NULL
               OR merchant_id IS NULL OR transaction_status IS NULL OR transaction_type IS NULL
               OR payment_method IS NULL OR card_country IS NULL THEN 'required' END,
        CASE WHEN length(cvv_code) > 3 OR length(card_number) > 16
               OR greatest(length(card_id), length(card_type), length(card_expiry), length(transaction_status),
                           length(transaction_type), length(payment_method)) > 20
               OR greatest(length(merchant_id), length(card_country)) > 50
               OR greatest(length(card_holder_name), length(issuer_bank_name)) > 100
               OR greatest(length(billing_address), length(shipping_address)) > 255 THEN 'width' END
    ) AS faults
    FROM staged_transactions
), verdicts AS (
    SELECT row_id, transaction_id,
           CASE WHEN faults != '' THEN faults
                WHEN transaction_id IN (SELECT transaction_id FROM card_transactions)
                  OR row_number() OVER (PARTITION BY transaction_id, faults ORDER BY row_id) > 1 THEN 'primary_key'
           END AS reasons
    FROM checked
)
SELECT row_id, transaction_id, if(reasons IS NULL, 'loaded', 'quarantined') AS outcome, reasons
FROM verdicts
