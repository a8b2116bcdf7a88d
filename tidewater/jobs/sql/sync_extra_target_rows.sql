-- Copy rows whose id no longer exists in the source.
SELECT * FROM app_users_copy t WHERE NOT EXISTS (SELECT 1 FROM app_users s WHERE s.id = t.id)
