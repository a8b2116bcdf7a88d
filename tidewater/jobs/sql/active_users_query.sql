-- Users whose active flag equals 1.
SELECT * FROM app_users WHERE active = 1
