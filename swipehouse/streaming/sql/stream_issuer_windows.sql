SELECT time_bucket(INTERVAL 15 MINUTES, transaction_date) - to_minutes(lead_minutes) AS window_start, issuer_bank_name,
       count(*) AS transactions,
       count(*) FILTER (transaction_status = 'Failed') AS failed,
       count(*) FILTER (fraud_flag) AS flagged,
       sum(transaction_amount::DECIMAL(18, 2))::DECIMAL(18, 2) AS total_amount
FROM (SELECT *, unnest([0, 15, 30, 45]) AS lead_minutes FROM card_transactions)
GROUP BY ALL
