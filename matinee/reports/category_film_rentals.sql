-- Rentals per category and film in the default reporting period.
SELECT category_id, film_id, count(*) AS rentals
FROM rental JOIN inventory USING (inventory_id) JOIN film_category USING (film_id)
WHERE rental_date >= TIMESTAMP '2005-01-01' AND rental_date <= TIMESTAMP '2006-06-30'
GROUP BY ALL
