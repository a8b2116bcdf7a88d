-- The copied SKU master: every source row, unchanged.
SELECT * FROM sku_master
