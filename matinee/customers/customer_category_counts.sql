-- Each customer's rentals per category, with share and rank.
SELECT
    customer_id,
    category_id,
    count(category_id) AS film_count,
    film_count / nullif(sum(film_count) OVER (PARTITION BY customer_id), 0) AS share,
    rank() OVER (PARTITION BY customer_id ORDER BY film_count DESC, category_id) AS category_rank
FROM $customer_base_information LEFT JOIN film_category USING (film_id)
GROUP BY customer_id, category_id
