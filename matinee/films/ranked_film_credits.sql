-- The ranked films under each of their categories and actors.
SELECT film_id, actor_id, category_id, rankings.* EXCLUDE (film_id)
FROM $film_rankings AS rankings JOIN film_category USING (film_id) JOIN film_actor USING (film_id)
