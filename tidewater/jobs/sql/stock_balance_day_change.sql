-- Change of each daily total against the previous stock day with the same key.
WITH h AS (SELECT *, CAST(stock_date AS DATE) AS stock_day FROM stock_balance
           WHERE stock_date IS NOT NULL),
latest AS (SELECT stock_day, MAX(add_time) AS add_time FROM h GROUP BY stock_day),
b AS (
    SELECT h.stock_day, h.organization_id, h.warehouse_id, h.customer_id, h.sku,
           SUM(h.qty_each) AS qty_each_total
    FROM h JOIN latest l ON l.stock_day = h.stock_day AND l.add_time = h.add_time
    GROUP BY h.stock_day, h.organization_id, h.warehouse_id, h.customer_id, h.sku
)
SELECT stock_day, organization_id, warehouse_id, customer_id, sku, qty_each_total,
       LAG(stock_day) OVER w AS prev_stock_day,
       LAG(qty_each_total) OVER w AS prev_qty_each_total,
       qty_each_total - LAG(qty_each_total) OVER w AS change
FROM b
WINDOW w AS (PARTITION BY organization_id, warehouse_id, customer_id, sku ORDER BY stock_day)
