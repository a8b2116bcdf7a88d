-- Stored stock days of NSA01 in WHC11 and WHB07 against the snapshot of the inbound lines known at each run.
WITH stored AS (
    SELECT *, CAST(stock_date AS DATE) AS stock_day FROM stock_balance
    WHERE organization_id = 'NSA01' AND warehouse_id IN ('WHC11', 'WHB07') AND stock_date IS NOT NULL),
runs AS (SELECT stock_day, MAX(add_time) AS run FROM stored GROUP BY stock_day),
expected AS (
    SELECT r.stock_day, z.sortir_id, z.sortir_line_id, CAST(z.qty AS BIGINT) * p.qty AS qty_each
    FROM inbound_details z
    JOIN runs r ON z.add_time < r.run
    JOIN sku_master s USING (organization_id, customer_id, sku)
    JOIN sku_warehouse w USING (organization_id, customer_id, sku, warehouse_id)
    JOIN pack_details p ON p.organization_id = z.organization_id AND p.pack_id = w.pack_id
                       AND p.pack_uom = 'PL' AND p.customer_id = 'CU001'
    WHERE z.organization_id = 'NSA01' AND z.warehouse_id IN ('WHC11', 'WHB07')),
a AS (SELECT stock_day, sortir_id, sortir_line_id, COUNT(*) AS n, COALESCE(SUM(qty_each), 0) AS units FROM stored GROUP BY ALL),
b AS (SELECT stock_day, sortir_id, sortir_line_id, COUNT(*) AS n, COALESCE(SUM(qty_each), 0) AS units FROM expected GROUP BY ALL)
SELECT COALESCE(a.stock_day, b.stock_day) AS stock_day,
       CAST(COALESCE(SUM(a.n), 0) AS BIGINT) AS stored_rows, CAST(COALESCE(SUM(b.n), 0) AS BIGINT) AS expected_rows,
       COUNT(*) FILTER (WHERE a.n IS NULL) AS missing_lines, COUNT(*) FILTER (WHERE b.n IS NULL) AS surplus_lines,
       COUNT(*) FILTER (WHERE a.n <> b.n OR a.units <> b.units) AS differing_lines
FROM a FULL JOIN b ON a.stock_day = b.stock_day AND a.sortir_id IS NOT DISTINCT FROM b.sortir_id
                  AND a.sortir_line_id IS NOT DISTINCT FROM b.sortir_line_id
GROUP BY 1
