-- Snapshot rows for organisation NSA01, warehouses WHC11 and WHB07, pallet
-- sizes of pack customer CU001, run time 2025-11-25 02:00:00.
SELECT z.organization_id, z.warehouse_id, z.sortir_id, z.sortir_line_id, z.customer_id,
       z.pallet_id, z.ean, z.qty AS qty_pallet,
       CAST(z.qty AS BIGINT) * CAST(p.qty AS BIGINT) AS qty_each,
       w.pack_id AS packey, z.sku,
       TIMESTAMP '2025-11-24 02:00:00' AS stock_date, '00' AS status,
       CAST(NULL AS TIMESTAMP) AS stop_calculate_date, CAST(NULL AS VARCHAR) AS note_text,
       CAST(NULL AS VARCHAR) AS udf01, CAST(NULL AS VARCHAR) AS udf02,
       CAST(NULL AS VARCHAR) AS udf03, CAST(NULL AS VARCHAR) AS udf04,
       CAST(NULL AS VARCHAR) AS udf05, 100 AS current_version, 2016 AS opr_seq_flag,
       'UDFTIMER' AS add_who, TIMESTAMP '2025-11-25 02:00:00' AS add_time,
       CAST(NULL AS VARCHAR) AS edit_who, CAST(NULL AS TIMESTAMP) AS edit_time
FROM inbound_details z
JOIN sku_master s
  ON z.organization_id = s.organization_id AND z.customer_id = s.customer_id AND z.sku = s.sku
JOIN sku_warehouse w
  ON z.organization_id = w.organization_id AND z.customer_id = w.customer_id
 AND z.sku = w.sku AND z.warehouse_id = w.warehouse_id
JOIN pack_details p
  ON z.organization_id = p.organization_id AND w.pack_id = p.pack_id AND p.pack_uom = 'PL'
WHERE z.organization_id = 'NSA01' AND w.warehouse_id IN ('WHC11', 'WHB07')
  AND p.customer_id = 'CU001'
