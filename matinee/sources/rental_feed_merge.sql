-- The rentals after the newest accepted changes have been applied.
WITH winners AS $newest_rental_changes
SELECT *, NULL::BIGINT AS change_id, 'kept' AS action FROM rental ANTI JOIN winners USING (rental_id)
UNION ALL
SELECT
    rental_id, customer_id, inventory_id, rental_date, exported_at, change_id,
    if(rental_id IN (SELECT rental_id FROM rental), 'updated', 'inserted')
FROM winners
