-- The lifecycle of each known customer with a rental, and the latest date among their rentals.
FROM $customer_lifecycle
JOIN (SELECT customer_id, max(rental_date) AS latest FROM rental GROUP BY customer_id) USING (customer_id)
