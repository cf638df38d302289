-- Nulls, repeats and ids that point nowhere in the raw tables, given that none of them is empty.
WITH cells AS $source_cells, parents(column_name, parent_name) AS (
    VALUES ('customer_id', 'store_customer'), ('rental_id', 'rental'), ('inventory_id', 'inventory'), ('film_id', 'film')
), counted AS (
    SELECT table_name, column_name, is_first, cell, count(*) AS copies FROM cells GROUP BY ALL
), findings AS (
    SELECT 'not_null' AS check_name, *, if(cell IS NULL, copies, 0) AS breaches FROM counted WHERE column_name <> '*'
    UNION ALL
    SELECT 'unique', *, if(cell IS NOT NULL AND copies > 1, 1, 0) FROM counted WHERE is_first
    UNION ALL
    SELECT 'repeated_rows', *, copies - 1 FROM counted WHERE column_name = '*'
    UNION ALL
    SELECT 'relationship', child.*, if(child.cell IS NOT NULL AND parent.cell IS NULL, child.copies, 0)
    FROM counted AS child
    JOIN parents ON parents.column_name = child.column_name AND parent_name <> child.table_name
    LEFT JOIN counted AS parent
        ON parent.table_name = parent_name AND parent.column_name = child.column_name AND parent.cell = child.cell
)
SELECT check_name, table_name, column_name, sum(copies)::BIGINT AS rows_checked, sum(breaches)::BIGINT AS failures
FROM findings
GROUP BY ALL
