WITH cells AS (
    SELECT column_name, content
    FROM (SELECT COLUMNS(*)::VARCHAR FROM warehouse_transactions)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
), distinct_counts AS (
    SELECT column_name, distinct_count
    FROM (SELECT count(DISTINCT COLUMNS(*)) FROM warehouse_transactions)
    UNPIVOT (distinct_count FOR column_name IN (COLUMNS(*)))
)
SELECT d.column_name,
       count(c.column_name) AS row_count,
       count(c.column_name) - count(content) AS null_count,
       distinct_count,
       CASE WHEN column_type = 'VARCHAR' THEN count(*) FILTER (trim(content, ' ') = '') END AS blank_count,
       CASE WHEN column_type = 'VARCHAR' THEN min(length(content))::INT END AS min_length,
       CASE WHEN column_type = 'VARCHAR' THEN max(length(content))::INT END AS max_length
FROM (DESCRIBE warehouse_transactions) d
JOIN distinct_counts n ON n.column_name = d.column_name
LEFT JOIN cells c ON c.column_name = d.column_name
GROUP BY d.column_name, column_type, distinct_count
