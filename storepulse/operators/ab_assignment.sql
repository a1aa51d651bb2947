-- One experiment group per store for the campaign (DuckDB dialect).
WITH asg_rows AS (
    SELECT DISTINCT store_id, variant FROM promo_assignments WHERE promo_name = 'Isla_Central_Q3_2024'
),
asg AS (
    SELECT store_id,
           COALESCE(list_sort(list(DISTINCT variant) FILTER (WHERE variant IS NOT NULL)), []::VARCHAR[]) AS variants,
           store_id IN ('ST0008', 'ST0037') AS forced
    FROM asg_rows GROUP BY store_id
),
assignment AS (
    SELECT store_id,
           CASE WHEN forced THEN 'CONTROL'
                WHEN list_contains(variants, 'TREATMENT') THEN 'TREATMENT'
                ELSE 'CONTROL' END AS experiment_group,
           variants, len(variants) > 1 AS had_conflict, forced
    FROM asg
)
SELECT * FROM assignment
