-- Primary-key columns per table from the declared catalog, in ordinal order.
WITH c AS (SELECT DISTINCT table_name, column_name, ordinal_position, column_key
           FROM column_catalog)
SELECT table_name,
       COALESCE(list(column_name ORDER BY ordinal_position) FILTER (WHERE column_key = 'PRI'),
                []) AS key_columns
FROM c GROUP BY table_name
