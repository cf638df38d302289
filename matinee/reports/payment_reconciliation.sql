-- Payments per month of loading and first broken link.
SELECT
    date_trunc('month', payment.loaded_at)::TIMESTAMP AS loaded_month,
    CASE
        WHEN rental.rental_id IS NULL THEN 'no_rental'
        WHEN store_customer.customer_id IS NULL THEN 'unknown_renter'
        WHEN inventory.film_id IS NULL THEN 'no_film'
        WHEN payment.customer_id IS NULL THEN 'no_payer'
        WHEN payment.customer_id <> rental.customer_id THEN 'other_payer'
        ELSE 'matched'
    END AS status,
    count(*) AS payments,
    count(*) - count(payment.amount) AS null_amounts,
    count(*) - count(DISTINCT (payment.rental_id, payment.customer_id, payment.amount, payment.loaded_at)) AS repeated_rows,
    coalesce(sum(payment.amount), 0)::DECIMAL(22, 2) AS amount
FROM payment
LEFT JOIN rental ON rental.rental_id = payment.rental_id
LEFT JOIN store_customer ON store_customer.customer_id = rental.customer_id
LEFT JOIN inventory ON inventory.inventory_id = rental.inventory_id
GROUP BY ALL
