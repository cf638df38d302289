-- The verdict on each exported change. DuckDB's JSON reader is more lenient than the standard, for
-- example about trailing commas; tests cover such bodies separately.
WITH changes AS (
    SELECT change_id, exported_at, count(*) AS deliveries, try_cast(any_value(body) AS JSON) AS document
    FROM rental_feed
    GROUP BY change_id, exported_at
), fields AS (
    SELECT
        change_id,
        name,
        coalesce(json_type(document -> name), 'NULL') <> 'NULL' AS given,
        if(json_type(document -> name) LIKE '%BIGINT', try_cast(document ->> name AS BIGINT), NULL) AS number,
        try_strptime(document ->> name, '%Y-%m-%d %H:%M:%S') AS parsed,
        if(strftime(parsed, '%Y-%m-%d %H:%M:%S') = (document ->> name), parsed, NULL) AS moment
    FROM (SELECT *, unnest(['rental_id', 'customer_id', 'inventory_id', 'rental_date']) AS name FROM changes)
), typed AS (
    SELECT
        change_id,
        bool_or(given AND if(name = 'rental_date', moment IS NULL, number IS NULL)) AS unusable,
        max(number) FILTER (name = 'rental_id') AS rental_id,
        max(number) FILTER (name = 'customer_id') AS customer_id,
        max(number) FILTER (name = 'inventory_id') AS inventory_id,
        max(moment) FILTER (name = 'rental_date') AS rental_date
    FROM fields
    GROUP BY change_id
)
SELECT
    change_id,
    exported_at,
    deliveries,
    CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN typed.rental_id IS NULL THEN 'bad_key'
        WHEN unusable THEN 'bad_value'
        ELSE 'accepted'
    END AS status,
    if(status = 'accepted', typed.rental_id, NULL) AS rental_id,
    if(status = 'accepted', typed.customer_id, NULL) AS customer_id,
    if(status = 'accepted', typed.inventory_id, NULL) AS inventory_id,
    if(status = 'accepted', typed.rental_date, NULL) AS rental_date
FROM changes JOIN typed USING (change_id)
