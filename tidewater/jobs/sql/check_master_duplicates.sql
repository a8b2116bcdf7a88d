-- Natural keys held by more than one row in the snapshot's master tables.
SELECT 'sku_master' AS table_name, concat_ws('|', organization_id, customer_id, sku) AS key_text,
       COUNT(*) AS row_count, COUNT(DISTINCT (organization_id, customer_id, sku, active_flag,
       sku_descr, edit_time)) AS distinct_rows
FROM sku_master GROUP BY organization_id, customer_id, sku HAVING COUNT(*) > 1
UNION ALL
SELECT 'sku_warehouse', concat_ws('|', organization_id, customer_id, sku, warehouse_id),
       COUNT(*), COUNT(DISTINCT (organization_id, customer_id, sku, warehouse_id, pack_id))
FROM sku_warehouse GROUP BY organization_id, customer_id, sku, warehouse_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'pack_details', concat_ws('|', organization_id, customer_id, pack_id, pack_uom),
       COUNT(*), COUNT(DISTINCT (organization_id, customer_id, pack_id, pack_uom, qty))
FROM pack_details GROUP BY organization_id, customer_id, pack_id, pack_uom HAVING COUNT(*) > 1
