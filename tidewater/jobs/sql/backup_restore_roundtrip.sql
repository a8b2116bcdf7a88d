-- Posts after a CSV backup and restore: empty titles come back NULL and times lose
-- fractions of a second.
SELECT user_id, NULLIF(title, '') AS title, date_trunc('second', created_at) AS created_at
FROM posts
