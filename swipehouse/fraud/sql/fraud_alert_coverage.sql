SELECT strftime(transaction_date, '%Y-%m') AS month, issuer_bank_name, payment_method,
       count(*) AS transactions,
       count(*) FILTER (fraud_flag) AS flagged,
       count(*) FILTER (fraud_flag AND fraud_alert_sent) AS alerted,
       sum(if(fraud_flag, transaction_amount, 0)::DECIMAL(18, 2))::DECIMAL(18, 2) AS flagged_amount,
       flagged / transactions AS fraud_rate,
       alerted / nullif(flagged, 0) AS alert_rate
FROM card_transactions
GROUP BY 1, 2, 3
