WITH ratings AS (SELECT DISTINCT * FROM watch_history WHERE score IS NOT NULL)
SELECT content_id, title, count(*) AS rating_count, avg(score) AS mean_score
FROM ratings JOIN titles USING (content_id)
GROUP BY ALL HAVING avg(score) > (SELECT avg(score) FROM ratings)
