-- Inbound keys (sortir_id, sortir_line_id) held by more than one row or with a NULL part.
SELECT sortir_id, sortir_line_id, COUNT(*) AS row_count,
       COUNT(DISTINCT (organization_id, warehouse_id, sortir_id, sortir_line_id, customer_id,
                       pallet_id, ean, sku, qty, add_time, edit_time, note_text)) AS distinct_rows
FROM inbound_details
GROUP BY sortir_id, sortir_line_id
HAVING COUNT(*) > 1 OR sortir_id IS NULL OR sortir_line_id IS NULL
