-- What each renter's rentals earned per month of the default reporting period.
SELECT
    rental.customer_id,
    date_trunc('month', rental_date)::TIMESTAMP AS rental_month,
    sum(amount)::DECIMAL(22, 2) AS amount,
    count(*) AS payments
FROM payment JOIN rental USING (rental_id)
WHERE rental_date >= TIMESTAMP '2005-01-01' AND rental_date <= TIMESTAMP '2005-12-31'
GROUP BY ALL
