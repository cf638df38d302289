-- Each known customer's rows loaded after the last run.
WITH rentals AS (
    SELECT
        *,
        loaded_at > TIMESTAMP '2006-09-30' AS fresh,
        max(rental_date) FILTER (NOT fresh) OVER () AS mark,
        (
            SELECT count(*) FROM payment
            WHERE payment.rental_id = rental.rental_id AND payment.loaded_at > TIMESTAMP '2006-09-30'
        ) AS fresh_payments
    FROM rental SEMI JOIN store_customer USING (customer_id)
)
SELECT
    customer_id,
    mark,
    count(*) FILTER (fresh AND (mark IS NULL OR rental_date > mark)) AS new_rentals,
    count(*) FILTER (fresh) - new_rentals AS late_rentals,
    sum(fresh_payments)::BIGINT AS new_payments,
    new_rentals = 0 AS missed
FROM rentals
WHERE fresh OR fresh_payments > 0
GROUP BY customer_id, mark
