-- Storage statement for 2025-11-01 to 2025-11-24: each day takes the latest run of the latest stored day up to it.
WITH h AS (SELECT *, CAST(stock_date AS DATE) AS stock_day FROM stock_balance WHERE stock_date IS NOT NULL),
own AS (SELECT * FROM h QUALIFY add_time = MAX(add_time) OVER (PARTITION BY stock_day)),
calendar AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-11-01', DATE '2025-11-24', INTERVAL 1 DAY) t(d)),
source AS (SELECT c.day, (SELECT MAX(stock_day) FROM own WHERE stock_day <= c.day) AS stock_day FROM calendar c),
daily AS (SELECT s.day, s.stock_day, o.organization_id, o.warehouse_id, o.customer_id,
                 COALESCE(SUM(o.qty_pallet), 0) AS pallets
          FROM source s JOIN own o ON o.stock_day = s.stock_day GROUP BY ALL)
SELECT organization_id, warehouse_id, customer_id, CAST(SUM(pallets) AS BIGINT) AS pallet_days,
       CAST(MAX(pallets) AS BIGINT) AS peak_pallets, COUNT(*) FILTER (WHERE stock_day < day) AS carried_days
FROM daily GROUP BY organization_id, warehouse_id, customer_id
