-- Per group means of weekly GMV, tickets and average ticket in the test window (DuckDB dialect).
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
win AS (
    SELECT store_id, SUM(total_amount) AS gmv, COUNT(*) AS n FROM kt
    WHERE d BETWEEN DATE '2024-09-01' AND DATE '2024-10-12' GROUP BY store_id
),
outcomes AS (
    SELECT a.store_id, a.experiment_group,
           CAST(COALESCE(w.gmv, 0) AS DOUBLE) / 6 AS weekly_gmv,
           COALESCE(w.n, 0) / 6.0 AS weekly_tickets,
           CASE WHEN COALESCE(w.n, 0) = 0 THEN 0.0 ELSE CAST(w.gmv AS DOUBLE) / w.n END AS avg_ticket
    FROM assignment a LEFT JOIN win w USING (store_id)
)
SELECT experiment_group, CAST(COUNT(*) AS BIGINT) AS stores, AVG(weekly_gmv) AS avg_weekly_gmv,
       AVG(weekly_tickets) AS avg_weekly_tickets, AVG(avg_ticket) AS avg_ticket
FROM outcomes GROUP BY experiment_group
