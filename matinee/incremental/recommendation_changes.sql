-- The customers whose list differs between the last load and now.
SELECT
    customer_id,
    CASE WHEN earlier.customer_id IS NULL THEN 'insert' WHEN later.customer_id IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    earlier.recommendations AS old_recommendations,
    later.recommendations AS new_recommendations
FROM (
    WITH rental AS (FROM rental WHERE loaded_at <= TIMESTAMP '2006-09-30'),
        payment AS (FROM payment WHERE loaded_at <= TIMESTAMP '2006-09-30')
    FROM $film_recommendations
) AS earlier
FULL JOIN $film_recommendations AS later USING (customer_id)
WHERE earlier.recommendations IS DISTINCT FROM later.recommendations
