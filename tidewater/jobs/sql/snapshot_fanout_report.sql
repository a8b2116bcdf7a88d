-- Inbound keys among the selected lines whose snapshot rows outnumber their rows.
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
), z AS (
    SELECT sortir_id, sortir_line_id, COUNT(*) AS inbound_rows FROM inbound_details
    WHERE organization_id = 'NSA01' AND warehouse_id IN ('WHC11', 'WHB07')
    GROUP BY sortir_id, sortir_line_id
), n AS (
    SELECT sortir_id, sortir_line_id, COUNT(*) AS snapshot_rows FROM snap
    GROUP BY sortir_id, sortir_line_id
)
SELECT z.sortir_id, z.sortir_line_id, z.inbound_rows, n.snapshot_rows
FROM z JOIN n ON n.sortir_id = z.sortir_id AND n.sortir_line_id = z.sortir_line_id
WHERE n.snapshot_rows > z.inbound_rows
