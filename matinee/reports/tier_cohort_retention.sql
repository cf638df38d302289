-- Activity and revenue per month of first rental, value tier and months since.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month, tier_rank) AS cohort_size
    FROM (
        SELECT customer_id, tier_rank, date_trunc('month', min(rental_date))::TIMESTAMP AS cohort_month
        FROM $customer_value_tiers JOIN rental USING (customer_id)
        GROUP BY customer_id, tier_rank
    )
), months AS (
    SELECT
        cohort_month,
        tier_rank,
        date_diff('month', cohort_month, rental_date)::INTEGER AS month_number,
        cohort_size,
        count(DISTINCT members.customer_id) AS active_customers,
        count(DISTINCT members.customer_id) / any_value(cohort_size) AS retention,
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
    FROM members JOIN rental USING (customer_id) LEFT JOIN payment USING (rental_id)
    WHERE rental_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY cohort_month, tier_rank ORDER BY month_number)::DECIMAL(22, 2) AS cumulative_revenue
FROM months
