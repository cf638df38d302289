-- Who rented which film in the default hold-out period.
SELECT DISTINCT customer_id, film_id, true AS hit
FROM rental JOIN inventory USING (inventory_id)
WHERE rental_date >= TIMESTAMP '2006-07-01'
