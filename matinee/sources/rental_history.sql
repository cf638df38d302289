-- Every state of every rental that differs from the one before it, with the period in which it was valid.
WITH states AS (
    SELECT rental_id, customer_id, inventory_id, rental_date, NULL::BIGINT AS change_id, loaded_at AS seen_at FROM rental
    UNION ALL
    SELECT rental_id, customer_id, inventory_id, rental_date, change_id, exported_at
    FROM $rental_feed_validation WHERE status = 'accepted'
), altered AS (
    FROM states
    WINDOW in_order AS (PARTITION BY rental_id ORDER BY change_id NULLS FIRST)
    QUALIFY row_number() OVER in_order = 1
        OR customer_id IS DISTINCT FROM lag(customer_id) OVER in_order
        OR inventory_id IS DISTINCT FROM lag(inventory_id) OVER in_order
        OR rental_date IS DISTINCT FROM lag(rental_date) OVER in_order
), versions AS (
    SELECT
        rental_id,
        row_number() OVER in_order AS version,
        customer_id,
        inventory_id,
        rental_date,
        change_id,
        max(seen_at) OVER in_order AS valid_from
    FROM altered
    WINDOW in_order AS (PARTITION BY rental_id ORDER BY change_id NULLS FIRST)
)
SELECT *, lead(valid_from) OVER (PARTITION BY rental_id ORDER BY version) AS valid_to FROM versions
