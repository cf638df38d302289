-- Ten different films for every customer: their own recommendations first, then the overall ranking.
WITH personal AS (
    SELECT customer_id, film_id, min(recommendation_position) AS place FROM $recommendation_reasons GROUP BY ALL
), possible AS (
    SELECT customer_id, film_id, film_performance_weighted_avg_rank FROM store_customer, $film_rankings
)
SELECT
    customer_id,
    rank() OVER (
        PARTITION BY customer_id ORDER BY place NULLS LAST, film_performance_weighted_avg_rank, film_id
    ) AS recommendation_position,
    film_id,
    if(place IS NULL, 'overall', 'personal') AS source
FROM possible ANTI JOIN $customer_watched_films USING (customer_id, film_id) LEFT JOIN personal USING (customer_id, film_id)
QUALIFY recommendation_position <= 10
