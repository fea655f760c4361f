WITH most_watched AS (
    SELECT content_id, count(DISTINCT watch_id) AS viewings
    FROM watch_history SEMI JOIN titles USING (content_id)
    GROUP BY content_id QUALIFY rank() OVER (ORDER BY viewings DESC) = 1
), credits AS (
    SELECT content_id, viewings, unnest(actors) AS actor, generate_subscripts(actors, 1) AS billing
    FROM most_watched JOIN titles USING (content_id)
)
SELECT content_id, actor.actor_id, actor.actor_name, viewings
FROM credits WHERE actor.actor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY content_id, actor.actor_id ORDER BY billing) = 1
