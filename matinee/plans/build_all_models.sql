-- The size of each model, and the attempt that stores it when the first one stops after level 1.
SELECT model, level, least(level, 2) AS attempt, row_count
FROM (
    SELECT 'customer_base_information' AS model, 1 AS level, count(*) AS row_count FROM $customer_base_information
    UNION ALL SELECT 'film_rankings', 1, count(*) FROM $film_rankings
    UNION ALL SELECT 'customer_lifecycle', 1, count(*) FROM $customer_lifecycle
    UNION ALL SELECT 'film_keywords', 2, count(*) FROM $film_keywords
    UNION ALL SELECT 'customer_favourites', 2, count(*) FROM $customer_favourites
    UNION ALL SELECT 'film_recommendations', 3, count(*) FROM $film_recommendations
)
