-- Records of the full inbound-line backup, headers excluded.
SELECT CASE WHEN organization_id IS NULL THEN '' ELSE '"' || replace(CAST(organization_id AS VARCHAR), '"', '""') || '"' END || ',' || CASE WHEN warehouse_id IS NULL THEN '' ELSE '"' || replace(CAST(warehouse_id AS VARCHAR), '"', '""') || '"' END || ',' || CASE WHEN sortir_id IS NULL THEN '' ELSE '"' || replace(CAST(sortir_id AS VARCHAR), '"', '""') || '"' END || ',' || CASE WHEN sortir_line_id IS NULL THEN '' ELSE '"' || replace(CAST(sortir_line_id AS VARCHAR), '"', '""') || '"' END || ',' || CASE WHEN customer_id IS NULL THEN '' ELSE '"' || replace(CAST(customer_id AS VARCHAR), '"', '""') || '"' END || ',' || CASE WHEN pallet_id IS NULL THEN '' ELSE '"' || replace(CAST(pallet_id AS VARCHAR), '"', '""') || '"' END || ',' || CASE WHEN ean IS NULL THEN '' ELSE '"' || replace(CAST(ean AS VARCHAR), '"', '""') || '"' END || ',' || CASE WHEN sku IS NULL THEN '' ELSE '"' || replace(CAST(sku AS VARCHAR), '"', '""') || '"' END || ',' || CASE WHEN qty IS NULL THEN '' ELSE '"' || replace(CAST(qty AS VARCHAR), '"', '""') || '"' END || ',' || CASE WHEN add_time IS NULL THEN '' ELSE '"' || strftime(add_time, '%Y-%m-%d %H:%M:%S') || '"' END || ',' || CASE WHEN edit_time IS NULL THEN '' ELSE '"' || strftime(edit_time, '%Y-%m-%d %H:%M:%S') || '"' END || ',' || CASE WHEN note_text IS NULL THEN '' ELSE '"' || replace(CAST(note_text AS VARCHAR), '"', '""') || '"' END AS record
FROM inbound_details
