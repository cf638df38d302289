-- All description matches, each with the first run in which both films had been rented.
WITH debuts AS (
    SELECT
        film_id,
        min(CASE WHEN loaded_at <= TIMESTAMP '2006-01-01' THEN 1 WHEN loaded_at <= TIMESTAMP '2006-07-01' THEN 2 ELSE 3 END) AS run
    FROM $customer_base_information JOIN rental USING (rental_id)
    GROUP BY film_id
)
SELECT pairs.*, greatest(own.run, other.run) AS added_in_run
FROM $film_keywords AS pairs
JOIN debuts AS own ON own.film_id = pairs.film_id
JOIN debuts AS other ON other.film_id = pairs.matched_film_id
