-- Per customer, the films matched to one of theirs.
SELECT
    *,
    EXISTS (
        FROM $customer_watched_films AS watched
        WHERE watched.customer_id = found.customer_id AND watched.film_id = found.matched_film_id
    ) AS already_watched
FROM (
    SELECT
        customer_id,
        matched_film_id,
        count(*) AS source_films,
        arg_min(film_id, (-word_matches, film_id)) AS because_film_id,
        max(word_matches) AS word_matches
    FROM $customer_watched_films JOIN $film_keywords USING (film_id)
    GROUP BY customer_id, matched_film_id
) AS found
