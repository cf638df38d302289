-- Every cell of the seven raw tables as text, and each whole row as a cell of column *.
WITH records AS (
    SELECT 'store_customer' AS table_name, to_json(store_customer) AS record FROM store_customer
    UNION ALL SELECT 'rental', to_json(rental) FROM rental
    UNION ALL SELECT 'payment', to_json(payment) FROM payment
    UNION ALL SELECT 'inventory', to_json(inventory) FROM inventory
    UNION ALL SELECT 'film', to_json(film) FROM film
    UNION ALL SELECT 'film_category', to_json(film_category) FROM film_category
    UNION ALL SELECT 'film_actor', to_json(film_actor) FROM film_actor
)
SELECT table_name, column_name, column_name = json_keys(record)[1] AS is_first, record ->> column_name AS cell
FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM records)
UNION ALL
SELECT table_name, '*', false, record::VARCHAR FROM records
