-- Per customer, the unwatched films within three matches of theirs.
WITH RECURSIVE pairs AS $film_keywords, walks(customer_id, film_id, hops, because_film_id) AS (
    SELECT customer_id, film_id, 0, film_id FROM $customer_watched_films
    UNION
    SELECT customer_id, matched_film_id, hops + 1, because_film_id FROM walks JOIN pairs USING (film_id) WHERE hops < 3
)
SELECT customer_id, film_id, min(hops) AS hops, arg_min(because_film_id, (hops, because_film_id)) AS because_film_id
FROM walks
GROUP BY customer_id, film_id
HAVING min(hops) > 0
