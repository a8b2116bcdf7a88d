-- Users who logged in after 2025-10-26 00:00:00 (30 days before 2025-11-25).
SELECT id, username, email, last_login FROM app_users
WHERE last_login > TIMESTAMP '2025-10-26 00:00:00'
