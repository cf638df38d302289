-- Each known customer's rentals, once per payment or once if unpaid.
SELECT
    timeline.customer_id, rental_id, inventory_id, timeline.rental_date, first_rental_date,
    payment.customer_id AS payer_id, amount
FROM $customer_rental_timeline AS timeline JOIN rental USING (rental_id) LEFT JOIN payment USING (rental_id)
