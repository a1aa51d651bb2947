-- Per store and Sunday week productivity KPIs (DuckDB dialect).
WITH rt AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_tickets
),
kt AS (
    SELECT transaction_id, store_id, total_amount, CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS d
    FROM rt WHERE rn = 1 AND status = 'COMPLETED'
),
kpis AS (
    SELECT kt.store_id, s.format, CAST(kt.d - CAST(dayofweek(kt.d) AS INTEGER) AS DATE) AS week_start,
           SUM(kt.total_amount) AS gmv, CAST(COUNT(*) AS BIGINT) AS tickets,
           CAST(SUM(kt.total_amount) AS DOUBLE) / NULLIF(ANY_VALUE(s.size_sqm), 0) AS gmv_per_sqm,
           CAST(COUNT(*) AS DOUBLE) / NULLIF(ANY_VALUE(s.size_sqm), 0) AS tickets_per_sqm,
           CAST(SUM(kt.total_amount) AS DOUBLE) / COUNT(*) AS avg_ticket
    FROM kt JOIN shops s ON s.store_id = kt.store_id
    GROUP BY 1, 2, 3
)
SELECT * FROM kpis
