-- Three full builds, without the exports, with those up to the last of October and with all, and how they differ.
WITH without_exports AS $all_model_rows, with_october AS (
    WITH rental_feed AS (FROM rental_feed WHERE exported_at <= TIMESTAMP '2006-10-31'), rental AS $rental_feed_merge
    FROM $all_model_rows
), with_all AS (
    WITH rental AS $rental_feed_merge FROM $all_model_rows
), builds AS (
    SELECT 1 AS run, * FROM without_exports UNION ALL SELECT 2, * FROM with_october UNION ALL SELECT 3, * FROM with_all
), compared AS (
    FROM builds FULL JOIN (SELECT run + 1 AS run, model, row_key, content AS earlier FROM builds) USING (run, model, row_key)
)
SELECT
    run,
    model,
    count(content) AS row_count,
    count(content) FILTER (earlier IS NULL) AS inserted,
    count(content) FILTER (earlier <> content) AS updated,
    count(earlier) FILTER (content IS NULL) AS deleted,
    coalesce(sum(control), 0) AS control_total
FROM (SELECT model, unnest([1, 2, 3]) AS run FROM $build_all_models) LEFT JOIN compared USING (run, model)
GROUP BY run, model
