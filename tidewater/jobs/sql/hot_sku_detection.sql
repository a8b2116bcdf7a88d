-- SKUs holding at least 2% of all inbound lines, with their share.
SELECT sku, COUNT(*) / (SELECT COUNT(*) FROM inbound_details) AS share_est
FROM inbound_details GROUP BY sku
HAVING COUNT(*) >= 0.02 * (SELECT COUNT(*) FROM inbound_details)
