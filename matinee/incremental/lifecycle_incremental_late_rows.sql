-- The full lifecycle of every renter, and the run that saw their last rental or payment.
SELECT
    * EXCLUDE (last_load),
    CASE WHEN last_load <= TIMESTAMP '2006-09-01' THEN 1 WHEN last_load <= TIMESTAMP '2006-09-30' THEN 2 ELSE 3 END AS last_run
FROM $customer_lifecycle
JOIN (
    SELECT rental.customer_id, max(greatest(rental.loaded_at, payment.loaded_at)) AS last_load
    FROM rental LEFT JOIN payment USING (rental_id)
    GROUP BY ALL
) USING (customer_id)
