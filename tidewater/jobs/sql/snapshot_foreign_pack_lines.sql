-- Snapshot rows and units per customer other than the pack customer CU001.
WITH snap AS (
    SELECT z.* , CAST(z.qty AS BIGINT) * CAST(p.qty AS BIGINT) AS qty_each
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
)
SELECT customer_id, COUNT(*) AS snapshot_rows, SUM(qty_each) AS qty_each_total
FROM snap WHERE customer_id <> 'CU001'
GROUP BY customer_id
