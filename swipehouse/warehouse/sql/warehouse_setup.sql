SELECT column_name, (row_number() OVER ())::INT AS position,
       CASE column_type WHEN 'VARCHAR' THEN 'string'
                        WHEN 'INTEGER' THEN 'int'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(column_type) END AS data_type,
       column_name IN ('year', 'month') AS is_partition
FROM (DESCRIBE warehouse_transactions)
