-- How often each combination of rules was followed by a rental.
SELECT
    category_match,
    actor_match,
    keyword_match,
    top_ten_overall_match,
    count(*) AS offers,
    count(hit) AS hits,
    count(DISTINCT customer_id) AS customers,
    count(hit) / count(*) AS hit_rate
FROM (WITH rental AS (FROM rental WHERE rental_date < TIMESTAMP '2006-07-01') FROM $recommendation_reasons)
LEFT JOIN $later_rentals USING (customer_id, film_id)
GROUP BY ALL
