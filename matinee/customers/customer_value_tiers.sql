-- Each customer's value tier.
SELECT customer_id, first_30_day_revenue, tier_rank FROM $customer_tier_standings
