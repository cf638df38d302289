-- Each renter's spend band. Further decimal places keep the interpolation exact.
WITH spenders AS (
    SELECT
        customer_id,
        sum(amount)::DECIMAL(22, 2) AS total_amount,
        quantile_cont(sum(amount)::DECIMAL(30, 8), 0.1) OVER ()::DECIMAL(30, 4) AS low_cut,
        quantile_cont(sum(amount)::DECIMAL(30, 8), 0.9) OVER ()::DECIMAL(30, 4) AS high_cut
    FROM $customer_monthly_value
    GROUP BY customer_id
)
SELECT
    customer_id,
    total_amount,
    low_cut::DOUBLE AS ten_perc,
    high_cut::DOUBLE AS ninety_perc,
    CASE
        WHEN total_amount IS NULL THEN 'unknown'
        WHEN total_amount <= low_cut THEN 'low'
        WHEN total_amount >= high_cut THEN 'high'
        ELSE 'core'
    END AS band
FROM spenders
