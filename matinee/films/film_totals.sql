-- Revenue, paid rentals and payers per film.
SELECT
    film_id,
    sum(amount)::DECIMAL(22, 2) AS amount,
    count(DISTINCT rental_id) AS rentals,
    count(DISTINCT payment.customer_id) AS customers
FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id)
GROUP BY film_id
