-- Every distinct rating event with validity and the first failing check.
WITH e AS (SELECT DISTINCT rating_id, user_oid, track_id, rating FROM track_ratings),
r AS (
  SELECT *, CASE WHEN user_oid IS NULL THEN 'no_user'
                 WHEN rating IS NULL THEN 'no_rating'
                 WHEN isnan(rating) THEN 'not_a_number'
                 WHEN rating < 1 OR rating > 5 THEN 'out_of_range' END AS reason
  FROM e
)
SELECT rating_id, user_oid, track_id, rating, reason IS NULL AS valid, reason FROM r
