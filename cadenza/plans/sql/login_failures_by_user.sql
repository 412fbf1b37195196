-- Attempts and failures per typed username, whether the name exists, last failure.
WITH a AS (SELECT DISTINCT attempt_id, username, password_digest, attempted_at FROM login_attempts),
acct AS (
  SELECT username, password_digest, min(user_oid) AS user_oid FROM app_users
  WHERE username IS NOT NULL AND password_digest IS NOT NULL
  GROUP BY username, password_digest
), l AS (
  SELECT a.username, a.attempted_at, acct.user_oid IS NOT NULL AS success
  FROM a LEFT JOIN acct ON a.username = acct.username AND a.password_digest = acct.password_digest
  WHERE a.username IS NOT NULL
)
SELECT username, count(*) AS n_attempts, count(*) FILTER (WHERE NOT success) AS n_failures,
       username IN (SELECT username FROM app_users WHERE username IS NOT NULL) AS known,
       max(attempted_at) FILTER (WHERE NOT success) AS last_failure_at
FROM l GROUP BY username
