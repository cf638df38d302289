-- Every row of the six models: its key, its whole content as text, and what it adds to the model's control total.
SELECT 'customer_base_information' AS model, [rental_id] AS row_key, stored::VARCHAR AS content, film_id::DECIMAL(38, 2) AS control
FROM $customer_base_information AS stored
UNION ALL SELECT 'film_keywords', [film_id, matched_film_id], stored::VARCHAR, word_matches FROM $film_keywords AS stored
UNION ALL SELECT 'customer_favourites', [customer_id], stored::VARCHAR, film_count FROM $customer_favourites AS stored
UNION ALL SELECT 'film_rankings', [film_id], stored::VARCHAR, film_performance_weighted_avg_rank FROM $film_rankings AS stored
UNION ALL SELECT 'customer_lifecycle', [customer_id], stored::VARCHAR, total_revenue FROM $customer_lifecycle AS stored
UNION ALL
SELECT 'film_recommendations', [customer_id], list(film_id ORDER BY recommendation_position)::VARCHAR, sum(film_id * recommendation_position)::DECIMAL(38, 2)
FROM $recommendation_reasons GROUP BY customer_id
