SELECT content_id, title, age_rating FROM titles ANTI JOIN watch_history USING (content_id)
