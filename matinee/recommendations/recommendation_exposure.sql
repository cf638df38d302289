-- How often each ranked film is recommended, next to its stock.
SELECT
    film_id,
    count(customer_id) AS slots,
    count(DISTINCT customer_id) AS customers,
    count(*) FILTER (recommendation_position = 1) AS first_places,
    avg(recommendation_position) AS avg_position,
    copies,
    customers / copies AS customers_per_copy
FROM (SELECT film_id, count(*) AS copies FROM $film_rankings JOIN inventory USING (film_id) GROUP BY film_id)
LEFT JOIN $recommendation_reasons USING (film_id)
GROUP BY film_id, copies
