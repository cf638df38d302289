-- Each known customer's rentals in order, with the gaps between them.
SELECT *, avg(days_to_next) OVER (PARTITION BY customer_id) AS avg_days_between_rentals
FROM (
    SELECT
        rental_id,
        customer_id,
        rank() OVER history AS sequence_number,
        rental_date,
        film_id,
        title,
        min(rental_date) OVER history AS first_rental_date,
        lead(rental_date) OVER history AS next_rental_date,
        date_diff('day', rental_date::DATE, next_rental_date::DATE)::INTEGER AS days_to_next
    FROM rental
    SEMI JOIN store_customer USING (customer_id)
    LEFT JOIN inventory USING (inventory_id)
    LEFT JOIN film USING (film_id)
    WINDOW history AS (PARTITION BY customer_id ORDER BY rental_date NULLS LAST, rental_id)
)
