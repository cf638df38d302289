-- Gold and platinum customers idle for over 90 days, with their first recommendation.
SELECT
    customer_id,
    store_id,
    tier_rank,
    date_diff('day', last_rental_date::DATE, DATE '2006-10-01')::INTEGER AS days_idle,
    total_revenue,
    last_film,
    film_id,
    title
FROM store_customer
JOIN $customer_lifecycle USING (customer_id)
JOIN $customer_value_tiers USING (customer_id)
LEFT JOIN (FROM $recommendation_reasons WHERE recommendation_position = 1) USING (customer_id)
LEFT JOIN film USING (film_id)
WHERE tier_rank IN ('gold', 'platinum') AND days_idle > 90
