-- For each film, the three other films most often rented next.
SELECT
    film_id,
    next_film_id,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY film_id) AS share,
    rank() OVER (PARTITION BY film_id ORDER BY count(*) DESC, next_film_id) AS ranked
FROM $film_successions
WHERE film_id <> next_film_id
GROUP BY film_id, next_film_id
QUALIFY ranked <= 3
