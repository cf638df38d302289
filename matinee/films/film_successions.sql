-- The film of each dated rental of a known customer, and the film that they rented next.
SELECT film_id, lead(film_id) OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id) AS next_film_id
FROM rental SEMI JOIN store_customer USING (customer_id) JOIN inventory USING (inventory_id)
WHERE rental_date IS NOT NULL AND film_id IS NOT NULL
