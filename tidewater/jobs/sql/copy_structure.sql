-- Columns of the empty copy of app_users: the source's columns, no rows.
SELECT column_name, CAST(ordinal_position AS INTEGER) AS ordinal_position,
       CASE data_type WHEN 'bigint' THEN 'bigint' WHEN 'int' THEN 'int'
            WHEN 'datetime' THEN 'timestamp_ntz' ELSE 'string' END AS spark_type,
       CAST(0 AS BIGINT) AS row_count
FROM (SELECT DISTINCT column_name, ordinal_position, data_type FROM column_catalog
      WHERE table_name = 'app_users')
