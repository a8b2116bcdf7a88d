-- Declared columns with the type a restore casts to.
SELECT DISTINCT table_name, column_name, data_type,
       CASE data_type WHEN 'bigint' THEN 'bigint' WHEN 'int' THEN 'int'
            WHEN 'datetime' THEN 'timestamp_ntz' WHEN 'timestamp' THEN 'timestamp_ntz'
            ELSE 'string' END AS spark_type,
       (lower(data_type) LIKE '%date%' OR lower(data_type) LIKE '%timestamp%') AS is_date,
       is_nullable = 'YES' AS nullable
FROM column_catalog
