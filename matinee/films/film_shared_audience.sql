-- For each film, the ten with most renters in common.
WITH renters AS (SELECT *, count(*) OVER (PARTITION BY film_id) AS audience FROM $customer_watched_films)
SELECT
    own.film_id,
    other.film_id AS matched_film_id,
    count(*) AS shared_customers,
    count(*) / (any_value(own.audience + other.audience) - count(*)) AS overlap,
    rank() OVER (PARTITION BY own.film_id ORDER BY count(*) DESC, other.film_id) AS ranked
FROM renters AS own JOIN renters AS other ON own.customer_id = other.customer_id AND own.film_id <> other.film_id
GROUP BY own.film_id, other.film_id
HAVING shared_customers >= 6
QUALIFY ranked <= 10
