-- The unwatched films that each rule finds for each customer.
SELECT
    customer_id,
    count(*) FILTER (category_match = 1) AS by_category,
    count(*) FILTER (actor_match = 1) AS by_actor,
    count(*) FILTER (keyword_match = 1) AS by_keyword,
    count(*) FILTER (top_ten_overall_match = 1) AS by_top_ten,
    count(*) FILTER (1 IN (category_match, actor_match, keyword_match, top_ten_overall_match)) AS candidates
FROM (SELECT DISTINCT customer_id FROM $customer_base_information) LEFT JOIN $all_film_matches USING (customer_id)
GROUP BY customer_id
