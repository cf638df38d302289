-- Each month's top ten per category, with each film's rank a month earlier.
WITH standings AS (
    SELECT *, rank() OVER (PARTITION BY rental_month, category_id ORDER BY rentals DESC, film_id) AS ranked
    FROM (
        SELECT date_trunc('month', rental_date)::TIMESTAMP AS rental_month, category_id, film_id, count(*) AS rentals
        FROM rental JOIN inventory USING (inventory_id) JOIN film_category USING (film_id)
        WHERE rental_date IS NOT NULL
        GROUP BY ALL
    )
)
SELECT listed.*, earlier.ranked AS previous_rank
FROM standings AS listed
LEFT JOIN standings AS earlier
    ON earlier.category_id = listed.category_id
    AND earlier.film_id = listed.film_id
    AND earlier.rental_month + INTERVAL 1 MONTH = listed.rental_month
WHERE listed.ranked <= 10
