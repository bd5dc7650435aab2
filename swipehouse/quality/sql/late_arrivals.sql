WITH cut_offs AS (
    SELECT strftime(date_trunc('month', started_at) - INTERVAL 1 MONTH, '%Y-%m') AS month, max(started_at) AS cut_off
    FROM workflow_runs
    GROUP BY ALL
)
SELECT month, cut_off,
       count(*) AS transactions,
       count(*) FILTER (created_at > cut_off) AS late_entries,
       sum(if(created_at > cut_off, transaction_amount, 0)::DECIMAL(18, 2))::DECIMAL(18, 2) AS late_amount,
       count(*) FILTER (updated_at > cut_off AND (created_at > cut_off) IS NOT TRUE) AS later_updates,
       count(DISTINCT card_number) FILTER (created_at > cut_off OR updated_at > cut_off) AS affected_cards
FROM card_transactions JOIN cut_offs ON month = strftime(transaction_date, '%Y-%m')
GROUP BY month, cut_off
