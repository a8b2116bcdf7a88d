-- Source rows, target rows, source rows whose id the target lacks, 1,000-row batches.
WITH m AS (SELECT COUNT(*) AS n FROM app_users s
           WHERE NOT EXISTS (SELECT 1 FROM app_users_copy t WHERE t.id = s.id))
SELECT (SELECT COUNT(*) FROM app_users) AS source_rows,
       (SELECT COUNT(*) FROM app_users_copy) AS target_rows,
       m.n AS missing_rows, CAST(ceil(m.n / 1000.0) AS BIGINT) AS batches
FROM m
