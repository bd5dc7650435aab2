SELECT strftime(transaction_date, '%Y-%m') AS month, merchant_id,
       count(*) FILTER (transaction_status = 'Completed') AS completed_count,
       count(*) FILTER (transaction_status = 'Pending') AS pending_count,
       count(*) FILTER (transaction_status = 'Failed') AS failed_count,
       count(*) - completed_count - pending_count - failed_count AS other_count,
       sum(if(transaction_status = 'Completed', amount, 0))::DECIMAL(18, 2) AS completed_amount,
       sum(if(transaction_status = 'Pending', amount, 0))::DECIMAL(18, 2) AS pending_amount,
       sum(if(transaction_status = 'Failed', amount, 0))::DECIMAL(18, 2) AS failed_amount,
       count(DISTINCT card_number) AS cards,
       failed_count / count(*) AS failure_rate
FROM (SELECT *, transaction_amount::DECIMAL(18, 2) AS amount FROM card_transactions)
GROUP BY 1, 2
