-- Last-three-month GMV and tickets per square metre per store (DuckDB dialect).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_tickets
),
t AS (
    SELECT transaction_id, store_id, status, total_amount,
           CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS d
    FROM ranked WHERE rn = 1
),
bounds AS (
    SELECT max(d) AS anchor, CAST(max(d) - INTERVAL 3 MONTH + INTERVAL 1 DAY AS DATE) AS win_start FROM t
),
per_store AS (
    SELECT t.store_id, SUM(t.total_amount) AS gmv, COUNT(DISTINCT t.transaction_id) AS tickets
    FROM t CROSS JOIN bounds b
    WHERE t.status = 'COMPLETED' AND t.d BETWEEN b.win_start AND b.anchor
    GROUP BY t.store_id
),
m AS (
    SELECT s.country, s.format, p.store_id, s.store_name, s.size_sqm, p.gmv, p.tickets,
           CASE WHEN s.size_sqm = 0 THEN NULL ELSE CAST(p.gmv AS DOUBLE) / s.size_sqm END AS gmv_per_sqm,
           CASE WHEN s.size_sqm = 0 THEN NULL ELSE CAST(p.tickets AS DOUBLE) / s.size_sqm END AS tickets_per_sqm,
           CAST(p.gmv AS DOUBLE) / p.tickets AS avg_ticket
    FROM per_store p JOIN shops s ON s.store_id = p.store_id
)
SELECT country, format, store_id, store_name, size_sqm, gmv, gmv_per_sqm, tickets, tickets_per_sqm,
       avg_ticket,
       RANK() OVER (PARTITION BY country, format ORDER BY gmv_per_sqm DESC NULLS LAST) AS rank,
       quantile_cont(gmv_per_sqm, 0.25) OVER (PARTITION BY country, format) AS p25_gmv_per_sqm,
       CASE WHEN gmv_per_sqm < quantile_cont(gmv_per_sqm, 0.25) OVER (PARTITION BY country, format)
            THEN 'BAJO_RENDIMIENTO' ELSE 'NORMAL' END AS flag
FROM m
