-- The tiers over all rows, and each customer's last move since the loads of the first and the thirtieth of September.
WITH first_run AS (
    WITH rental AS (FROM rental WHERE loaded_at <= TIMESTAMP '2006-09-01'),
        payment AS (FROM payment WHERE loaded_at <= TIMESTAMP '2006-09-01')
    SELECT customer_id, tier_rank AS first_tier FROM $customer_value_tiers
), second_run AS (
    WITH rental AS (FROM rental WHERE loaded_at <= TIMESTAMP '2006-09-30'),
        payment AS (FROM payment WHERE loaded_at <= TIMESTAMP '2006-09-30')
    SELECT customer_id, tier_rank AS second_tier FROM $customer_value_tiers
)
SELECT
    customer_id,
    first_30_day_revenue,
    tier_rank,
    CASE WHEN tier_rank <> second_tier THEN second_tier WHEN tier_rank <> first_tier THEN first_tier END AS previous_tier_rank,
    CASE WHEN tier_rank <> second_tier THEN 3 WHEN tier_rank <> first_tier THEN 2 ELSE 1 END AS tier_since_run
FROM $customer_value_tiers JOIN first_run USING (customer_id) JOIN second_run USING (customer_id)
