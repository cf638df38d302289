-- The ten best films per customer with weights 1, 2, 3 and 0.
SELECT
    customer_id,
    rank() OVER (PARTITION BY customer_id ORDER BY score DESC, film_performance_weighted_avg_rank, film_id) AS recommendation_position,
    film_id,
    score AS overall_score
FROM (SELECT *, category_match + 2 * actor_match + 3 * keyword_match AS score FROM $all_film_matches)
WHERE score > 0
QUALIFY recommendation_position <= 10
