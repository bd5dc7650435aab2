SELECT id AS transaction_id, 'required' AS rule, column_name
FROM (
    SELECT transaction_id AS id,
           COLUMNS(* EXCLUDE (billing_address, shipping_address, fraud_flag, fraud_alert_sent,
                              created_at, updated_at, year, month)) IS NULL
    FROM warehouse_transactions
) UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (id))))
WHERE missing
