-- Distinct SKU-warehouse settings with no pallet unit (PL, quantity set) for the same
-- organisation, customer and pack.
SELECT DISTINCT w.organization_id, w.customer_id, w.sku, w.warehouse_id, w.pack_id
FROM sku_warehouse w
WHERE NOT EXISTS (
    SELECT 1 FROM pack_details p
    WHERE p.organization_id = w.organization_id AND p.customer_id = w.customer_id
      AND p.pack_id = w.pack_id AND p.pack_uom = 'PL' AND p.qty IS NOT NULL)
