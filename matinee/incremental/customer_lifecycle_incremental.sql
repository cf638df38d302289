-- The table after three runs, each of which takes the customers with a rental after its latest rental date.
WITH after_first AS (
    WITH rental AS (FROM rental WHERE loaded_at <= TIMESTAMP '2006-09-01'),
        payment AS (FROM payment WHERE loaded_at <= TIMESTAMP '2006-09-01')
    SELECT *, 1 AS last_run FROM $renter_lifecycles
), second_run AS (
    WITH rental AS (FROM rental WHERE loaded_at <= TIMESTAMP '2006-09-30'),
        payment AS (FROM payment WHERE loaded_at <= TIMESTAMP '2006-09-30')
    SELECT seen.*, 2 AS last_run
    FROM $renter_lifecycles AS seen, (SELECT max(last_rental_date) AS mark FROM after_first)
    WHERE mark IS NULL OR latest > mark
), after_second AS (
    FROM after_first ANTI JOIN second_run USING (customer_id) UNION ALL FROM second_run
), third_run AS (
    SELECT seen.*, 3 AS last_run
    FROM $renter_lifecycles AS seen, (SELECT max(last_rental_date) AS mark FROM after_second)
    WHERE mark IS NULL OR latest > mark
)
SELECT * EXCLUDE (latest) FROM (FROM after_second ANTI JOIN third_run USING (customer_id) UNION ALL FROM third_run)
