-- Mean monthly value of the core spenders, per home store.
SELECT store_id, rental_month, avg(amount) AS average_amount
FROM $customer_monthly_value JOIN $customer_spend_bands USING (customer_id) JOIN store_customer USING (customer_id)
WHERE band = 'core'
GROUP BY ALL
ORDER BY ALL
