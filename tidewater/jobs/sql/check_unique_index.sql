-- E-mail values held by more than one user, with those users' ids ascending.
SELECT email, COUNT(*) AS row_count, list(id ORDER BY id) AS ids
FROM app_users WHERE email IS NOT NULL
GROUP BY email HAVING COUNT(*) > 1
