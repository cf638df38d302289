-- The ten most rented films of each category.
SELECT *, rank() OVER (PARTITION BY category_id ORDER BY rentals DESC, film_id) AS ranked
FROM $category_film_rentals
QUALIFY ranked <= 10
