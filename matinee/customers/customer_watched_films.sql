-- How often each customer rented each film.
SELECT customer_id, film_id, count(*) AS rentals FROM $customer_base_information GROUP BY ALL
