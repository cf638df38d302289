-- The lifecycles over the merged rentals, marking who rents, or used to rent, a changed one.
WITH merged AS $rental_feed_merge, affected AS (
    SELECT unnest([merged.customer_id, rental.customer_id]) AS customer_id
    FROM merged LEFT JOIN rental USING (rental_id)
    WHERE action <> 'kept'
)
SELECT *, coalesce(customer_id IN (FROM affected), false) AS refreshed
FROM (WITH rental AS (FROM merged) FROM $customer_lifecycle)
