-- The current lifecycle and ranking, beside the four other models as of the load of the first of September.
WITH earlier AS (
    WITH rental AS (FROM rental WHERE loaded_at <= TIMESTAMP '2006-09-01'),
        payment AS (FROM payment WHERE loaded_at <= TIMESTAMP '2006-09-01')
    SELECT customer_id, len(films) AS rentals, top_category, film_id, matched_films
    FROM $customer_favourites
    LEFT JOIN (SELECT customer_id, film_id FROM $recommendation_reasons WHERE recommendation_position = 1) USING (customer_id)
    LEFT JOIN (SELECT film_id, count(*) AS matched_films FROM $film_keywords GROUP BY film_id) USING (film_id)
)
SELECT
    customer_id,
    total_revenue,
    last_rental_date,
    coalesce(rentals, 0) AS rentals,
    top_category,
    film_id,
    film_overall_performance,
    coalesce(matched_films, 0) AS matched_films
FROM $customer_lifecycle LEFT JOIN earlier USING (customer_id) LEFT JOIN $film_rankings USING (film_id)
