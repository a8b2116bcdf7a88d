-- Posts of users created since 2024, newest users first.
SELECT u.id, u.name, u.email, p.title, p.created_at
FROM app_users u JOIN posts p ON u.id = p.user_id
WHERE u.created_at >= TIMESTAMP '2024-01-01 00:00:00'
ORDER BY u.created_at DESC
