-- The connected groups of matching films.
WITH RECURSIVE pairs AS $film_keywords, relatives(film_id, relative) AS (
    SELECT film_id, film_id FROM $customer_base_information
    UNION
    SELECT relatives.film_id, matched_film_id FROM relatives JOIN pairs ON pairs.film_id = relatives.relative
)
SELECT
    film_id,
    min(relative) AS family_id,
    count(*) AS family_size,
    (SELECT count(*) FROM pairs WHERE pairs.film_id = relatives.film_id) AS direct_matches
FROM relatives
GROUP BY film_id
