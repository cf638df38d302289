-- Per combination of rules, the pairs of customer and film before the hold-out period, and those rented in it.
SELECT category_match, actor_match, keyword_match, top_ten_overall_match, count(*) AS examples, count(hit) AS positives
FROM (WITH rental AS (FROM rental WHERE rental_date < TIMESTAMP '2006-07-01') FROM $all_film_matches)
LEFT JOIN $later_rentals USING (customer_id, film_id)
GROUP BY ALL
