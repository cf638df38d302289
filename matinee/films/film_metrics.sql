-- The three catalogue-wide ranks. Quotients are compared as scaled integers, so that equal ones tie.
SELECT
    *,
    amount::DOUBLE / nullif(customers, 0) AS amount_per_customer,
    dense_rank() OVER (ORDER BY amount DESC NULLS FIRST) AS amount_position,
    dense_rank() OVER (ORDER BY rentals DESC NULLS FIRST) AS rentals_position,
    dense_rank() OVER (
        ORDER BY (amount * 100)::HUGEINT * 1000000000000000000 // nullif(customers, 0) DESC NULLS FIRST
    ) AS apc_position
FROM $film_totals
