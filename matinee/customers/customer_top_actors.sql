-- Each customer's three most rented actors; a null actor stands for rentals that reach none.
SELECT
    customer_id,
    rank() OVER (PARTITION BY customer_id ORDER BY count(DISTINCT rental_id) DESC, actor_id NULLS LAST) AS actor_ranked,
    actor_id,
    count(DISTINCT rental_id) AS rentals
FROM store_customer
LEFT JOIN rental USING (customer_id)
LEFT JOIN inventory USING (inventory_id)
LEFT JOIN film_actor USING (film_id)
GROUP BY customer_id, actor_id
QUALIFY actor_ranked <= 3
