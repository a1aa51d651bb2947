-- Balance of experiment groups before the test (DuckDB dialect).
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
),
rt AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_tickets
),
kt AS (
    SELECT transaction_id, store_id, total_amount, CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS d
    FROM rt WHERE rn = 1 AND status = 'COMPLETED'
),
pre AS (
    SELECT store_id, SUM(total_amount) AS gmv FROM kt
    WHERE d BETWEEN DATE '2024-07-21' AND DATE '2024-08-31' GROUP BY store_id
),
ps AS (
    SELECT a.experiment_group, s.format, s.size_sqm, CAST(p.gmv AS DOUBLE) / 6 AS base
    FROM assignment a JOIN shops s ON s.store_id = a.store_id LEFT JOIN pre p ON p.store_id = a.store_id
),
fm AS (
    SELECT experiment_group, map(list(format ORDER BY format), list(n ORDER BY format)) AS formats
    FROM (SELECT experiment_group, format, CAST(COUNT(*) AS BIGINT) AS n FROM ps GROUP BY 1, 2)
    GROUP BY experiment_group
)
SELECT g.experiment_group, g.stores, g.avg_weekly_base_gmv, g.avg_size_sqm, fm.formats
FROM (SELECT experiment_group, CAST(COUNT(*) AS BIGINT) AS stores, COALESCE(AVG(base), 0.0) AS avg_weekly_base_gmv,
             AVG(size_sqm) AS avg_size_sqm
      FROM ps GROUP BY experiment_group) g
JOIN fm USING (experiment_group)
