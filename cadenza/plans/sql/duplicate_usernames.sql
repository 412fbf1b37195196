-- Names shared by several accounts after trimming outer blanks and lower-casing.
WITH f AS (
  SELECT *, lower(regexp_replace(username, '^\s+|\s+$', '', 'g')) AS folded_name FROM app_users
), r AS (
  SELECT *, row_number() OVER (PARTITION BY folded_name ORDER BY created_at, user_oid) AS rn FROM f
)
SELECT folded_name, count(*) AS n_accounts, count(DISTINCT username) AS n_spellings,
       max(CASE WHEN rn = 1 THEN user_oid END) AS first_user_oid
FROM r GROUP BY folded_name HAVING count(*) >= 2
