-- Stock days holding rows of two or more snapshot runs (distinct add_time).
WITH h AS (SELECT CAST(stock_date AS DATE) AS stock_day, add_time FROM stock_balance
           WHERE stock_date IS NOT NULL),
d AS (SELECT stock_day, COUNT(DISTINCT add_time) AS runs, COUNT(*) AS row_count,
             MAX(add_time) AS latest FROM h GROUP BY stock_day)
SELECT d.stock_day, d.runs, d.row_count,
       (SELECT COUNT(*) FROM h WHERE h.stock_day = d.stock_day AND h.add_time = d.latest)
         AS rows_latest_run
FROM d WHERE d.runs >= 2
