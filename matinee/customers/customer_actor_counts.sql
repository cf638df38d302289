-- Each customer's rentals per actor.
SELECT customer_id, actor_id, count(*) AS rentals
FROM $customer_base_information JOIN film_actor USING (film_id)
GROUP BY ALL
