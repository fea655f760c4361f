WITH accepted AS (
    SELECT * FROM titles WHERE (length(title) > 60 OR length(content_type) > 10 OR length(age_rating) > 5) IS NOT TRUE
), genre_entries AS (
    SELECT *, (length(genre) > 20) IS TRUE AS rejected FROM (SELECT content_id, unnest(genres) AS genre FROM accepted)
), cast_entries AS (
    SELECT *, (length(actor_name) > 20 OR length(role_type) > 10) IS TRUE AS rejected
    FROM (SELECT content_id, unnest(actors, recursive := true) FROM accepted)
), pairs AS (
    SELECT DISTINCT content_id, genre FROM genre_entries WHERE genre IS NOT NULL AND NOT rejected
), roles AS (
    SELECT DISTINCT content_id, actor_id, role_type FROM cast_entries WHERE actor_id IS NOT NULL AND NOT rejected
)
SELECT 'contents' AS table_name, count(*) AS loaded_rows, (SELECT count(*) FROM titles) - count(*) AS rejected_rows
FROM accepted
UNION ALL SELECT 'content_genres', count(*), (SELECT count(*) FROM genre_entries WHERE rejected) FROM pairs
UNION ALL SELECT 'genres', count(DISTINCT genre), 0 FROM pairs
UNION ALL SELECT 'content_actors', count(*), (SELECT count(*) FROM cast_entries WHERE rejected) FROM roles
UNION ALL SELECT 'actors', count(DISTINCT actor_id), 0 FROM roles
UNION ALL SELECT 'watch_history', count(DISTINCT watch_id), count(*) - count(DISTINCT watch_id) FROM watch_history
UNION ALL SELECT 'ratings', count(DISTINCT watch_id), 0 FROM watch_history WHERE score IS NOT NULL
