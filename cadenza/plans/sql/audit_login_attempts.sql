-- Each distinct attempt labelled by an exact (username, digest) match.
WITH a AS (SELECT DISTINCT attempt_id, username, password_digest, attempted_at FROM login_attempts),
acct AS (
  SELECT username, password_digest, min(user_oid) AS user_oid FROM app_users
  WHERE username IS NOT NULL AND password_digest IS NOT NULL
  GROUP BY username, password_digest
)
SELECT a.attempt_id, a.username, a.attempted_at, acct.user_oid IS NOT NULL AS success, acct.user_oid
FROM a LEFT JOIN acct ON a.username = acct.username AND a.password_digest = acct.password_digest
