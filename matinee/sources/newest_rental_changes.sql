-- The newest accepted change of each rental, and how many it has had.
SELECT
    rental_id, change_id, exported_at, customer_id, inventory_id, rental_date,
    count(*) OVER (PARTITION BY rental_id) AS versions
FROM $rental_feed_validation
WHERE status = 'accepted'
QUALIFY change_id = max(change_id) OVER (PARTITION BY rental_id)
