-- By brute force: every unwatched ranked film for every customer, once per category, with the rules it meets.
WITH favourites AS $customer_favourites, resembling AS (
    SELECT customer_id, matched_film_id AS film_id, 1 AS found FROM $customer_keyword_matches
)
SELECT
    favourites.customer_id,
    rankings.film_id,
    category_id,
    (category_id IS NOT DISTINCT FROM top_category)::INTEGER AS category_match,
    (film_actor.actor_id IS NOT NULL)::INTEGER AS actor_match,
    coalesce(found, 0) AS keyword_match,
    (film_overall_performance <= 10)::INTEGER AS top_ten_overall_match,
    category_match + actor_match + keyword_match + top_ten_overall_match AS overall_score,
    film_performance_weighted_avg_rank,
    top_actor
FROM favourites
JOIN $film_rankings AS rankings ON NOT list_contains(films, rankings.film_id)
JOIN (SELECT DISTINCT * FROM film_category) AS film_category ON film_category.film_id = rankings.film_id
LEFT JOIN (SELECT DISTINCT * FROM film_actor) AS film_actor
    ON film_actor.film_id = rankings.film_id AND film_actor.actor_id = top_actor
LEFT JOIN resembling ON resembling.customer_id = favourites.customer_id AND resembling.film_id = rankings.film_id
