-- The final ranking, next to the one as of the run before.
FROM $film_rankings
LEFT JOIN (
    WITH rental AS (FROM rental WHERE loaded_at <= TIMESTAMP '2006-09-30'),
        payment AS (FROM payment WHERE loaded_at <= TIMESTAMP '2006-09-30')
    SELECT film_id, film_overall_performance AS previous_overall_performance FROM $film_rankings
) USING (film_id)
