-- One row per burst of at least three failed logins for a name; a gap of more than 7 days ends a burst.
WITH failed AS (
  SELECT DISTINCT a.attempt_id, a.username, a.attempted_at FROM login_attempts a
  WHERE a.username IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM app_users u WHERE u.username = a.username AND u.password_digest = a.password_digest)
),
marked AS (
  SELECT *, CASE WHEN attempted_at - lag(attempted_at) OVER (PARTITION BY username ORDER BY attempted_at, attempt_id) <= INTERVAL 7 DAY
                 THEN 0 ELSE 1 END AS starts FROM failed
),
bursts AS (SELECT *, sum(starts) OVER (PARTITION BY username ORDER BY attempted_at, attempt_id) AS burst FROM marked),
counted AS (SELECT *, row_number() OVER (PARTITION BY username, burst ORDER BY attempted_at, attempt_id) AS n FROM bursts)
SELECT username, min(attempted_at) AS started_at, max(attempted_at) AS alerted_at
FROM counted WHERE n <= 3 GROUP BY username, burst HAVING count(*) = 3
