WITH ratings AS (
    SELECT DISTINCT * FROM watch_history WHERE score IS NOT NULL
), pairs AS (
    SELECT DISTINCT content_id, unnest(genres) AS genre FROM titles
), scored AS (
    SELECT genre, count(*) AS rating_count, avg(score) AS mean_score, (SELECT avg(score) FROM ratings) AS overall_mean
    FROM ratings JOIN pairs USING (content_id) WHERE genre IS NOT NULL GROUP BY genre
)
SELECT * FROM scored WHERE mean_score > overall_mean
