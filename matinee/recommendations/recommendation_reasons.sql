-- Each customer's ten best offers, with the cast behind them.
WITH kept AS (
    SELECT
        customer_id,
        row_number() OVER (
            PARTITION BY customer_id ORDER BY overall_score DESC, film_performance_weighted_avg_rank, film_id, category_id
        ) AS recommendation_position,
        * EXCLUDE (customer_id)
    FROM $all_offers
    QUALIFY recommendation_position <= 10
)
SELECT kept.* EXCLUDE (top_actor), if(overall_score = actor_match, [top_actor], actors) AS actors_in_film
FROM kept JOIN (SELECT film_id, list_sort(list(DISTINCT actor_id)) AS actors FROM film_actor GROUP BY film_id) USING (film_id)
WHERE overall_score > 0
