-- Each customer's tier and the cut at which it starts. Further decimal places keep the interpolation exact.
WITH compared AS (
    SELECT
        customer_id,
        first_30_day_revenue,
        quantile_cont(first_30_day_revenue::DECIMAL(30, 8), [0.3, 0.6, 0.9]) OVER ()::DECIMAL(30, 4)[] AS cuts
    FROM $customer_lifecycle
)
SELECT
    *,
    if(
        first_30_day_revenue IS NULL,
        'did_not_purchase',
        ['bronze', 'silver', 'gold', 'platinum'][1 + len([cut FOR cut IN cuts IF cut <= first_30_day_revenue])]
    ) AS tier_rank
FROM compared
