-- Insert-if-absent decision for every sign-up form, by exact username.
WITH f AS (
  SELECT s.*,
         s.username IS NULL OR s.username = '' OR s.password_digest IS NULL AS invalid,
         EXISTS (SELECT 1 FROM app_users u WHERE u.username = s.username) AS taken
  FROM signup_forms s
), r AS (
  SELECT *, min(CASE WHEN NOT invalid AND NOT taken THEN signup_id END)
              OVER (PARTITION BY username) AS first_id
  FROM f
), d AS (
  SELECT signup_id, username,
         CASE WHEN invalid THEN 'invalid' WHEN taken THEN 'exists'
              WHEN signup_id <> first_id THEN 'duplicate' END AS reason
  FROM r
)
SELECT signup_id, username, reason IS NULL AS accepted, reason FROM d
