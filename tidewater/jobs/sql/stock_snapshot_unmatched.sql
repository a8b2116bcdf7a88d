-- Selected inbound lines (NSA01; WHC11, WHB07) that yield no snapshot row, with the
-- first join that fails.
WITH z AS (
    SELECT * FROM inbound_details
    WHERE organization_id = 'NSA01' AND warehouse_id IN ('WHC11', 'WHB07')
), s AS (
    SELECT DISTINCT organization_id, customer_id, sku FROM sku_master
), w AS (
    SELECT DISTINCT organization_id, customer_id, sku, warehouse_id FROM sku_warehouse
), wp AS (
    SELECT DISTINCT w.organization_id, w.customer_id, w.sku, w.warehouse_id
    FROM sku_warehouse w
    JOIN pack_details p
      ON p.organization_id = w.organization_id AND p.pack_id = w.pack_id
     AND p.pack_uom = 'PL' AND p.customer_id = 'CU001'
), r AS (
    SELECT z.sortir_id, z.sortir_line_id, z.customer_id, z.sku, z.warehouse_id,
           CASE WHEN s.sku IS NULL THEN 'no_sku_master'
                WHEN w.sku IS NULL THEN 'no_sku_warehouse'
                WHEN wp.sku IS NULL THEN 'no_pallet_pack' END AS reason
    FROM z
    LEFT JOIN s ON s.organization_id = z.organization_id AND s.customer_id = z.customer_id
               AND s.sku = z.sku
    LEFT JOIN w ON w.organization_id = z.organization_id AND w.customer_id = z.customer_id
               AND w.sku = z.sku AND w.warehouse_id = z.warehouse_id
    LEFT JOIN wp ON wp.organization_id = z.organization_id AND wp.customer_id = z.customer_id
                AND wp.sku = z.sku AND wp.warehouse_id = z.warehouse_id
)
SELECT * FROM r WHERE reason IS NOT NULL
