-- Ids in both tables whose other columns differ, with the differing column names.
WITH j AS (
    SELECT s.id,
           list_filter([
             CASE WHEN s.name IS DISTINCT FROM t.name THEN 'name' END,
             CASE WHEN s.username IS DISTINCT FROM t.username THEN 'username' END,
             CASE WHEN s.email IS DISTINCT FROM t.email THEN 'email' END,
             CASE WHEN s.active IS DISTINCT FROM t.active THEN 'active' END,
             CASE WHEN s.created_at IS DISTINCT FROM t.created_at THEN 'created_at' END,
             CASE WHEN s.last_login IS DISTINCT FROM t.last_login THEN 'last_login' END
           ], lambda x: x IS NOT NULL) AS changed_columns
    FROM app_users s JOIN app_users_copy t ON s.id = t.id
)
SELECT id, changed_columns FROM j WHERE len(changed_columns) > 0
