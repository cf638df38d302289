-- The words of each rented film, stop words aside, and how many films use each.
SELECT desc_word, film_id, count(*) OVER (PARTITION BY desc_word) AS film_count
FROM (
    SELECT film_id, unnest(list_distinct(string_split(lower(description), ' '))) AS desc_word
    FROM film
    WHERE description <> '' AND film_id IN (SELECT film_id FROM $customer_base_information)
)
WHERE NOT list_contains(['a', 'an', 'and', 'in', 'the', 'of', 'who'], desc_word)
