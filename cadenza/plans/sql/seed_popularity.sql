-- Requests, distinct users and first and last request time per exact seed name.
SELECT music_file, count(*) AS n_requests, count(DISTINCT user_oid) AS n_users,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM track_requests
WHERE music_file IS NOT NULL AND music_file <> ''
GROUP BY music_file
