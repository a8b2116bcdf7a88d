-- Records of the active-user backup, headers excluded.
SELECT CASE WHEN id IS NULL THEN '' ELSE '"' || replace(CAST(id AS VARCHAR), '"', '""') || '"' END || ',' || CASE WHEN name IS NULL THEN '' ELSE '"' || replace(CAST(name AS VARCHAR), '"', '""') || '"' END || ',' || CASE WHEN username IS NULL THEN '' ELSE '"' || replace(CAST(username AS VARCHAR), '"', '""') || '"' END || ',' || CASE WHEN email IS NULL THEN '' ELSE '"' || replace(CAST(email AS VARCHAR), '"', '""') || '"' END || ',' || CASE WHEN active IS NULL THEN '' ELSE '"' || replace(CAST(active AS VARCHAR), '"', '""') || '"' END || ',' || CASE WHEN created_at IS NULL THEN '' ELSE '"' || strftime(created_at, '%Y-%m-%d %H:%M:%S') || '"' END || ',' || CASE WHEN last_login IS NULL THEN '' ELSE '"' || strftime(last_login, '%Y-%m-%d %H:%M:%S') || '"' END AS record
FROM app_users WHERE active = 1
