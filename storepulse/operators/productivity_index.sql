-- Composite store productivity index from percentile ranks within format (DuckDB dialect).
WITH rt AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_tickets
),
kt AS (
    SELECT transaction_id, store_id, total_amount FROM rt WHERE rn = 1 AND status = 'COMPLETED'
),
totals AS (
    SELECT kt.store_id, s.format,
           CAST(SUM(kt.total_amount) AS DOUBLE) / NULLIF(ANY_VALUE(s.size_sqm), 0) AS gmv_per_sqm,
           CAST(COUNT(*) AS DOUBLE) / NULLIF(ANY_VALUE(s.size_sqm), 0) AS tickets_per_sqm,
           CAST(SUM(kt.total_amount) AS DOUBLE) / COUNT(*) AS avg_ticket
    FROM kt JOIN shops s ON s.store_id = kt.store_id
    GROUP BY 1, 2
),
idx AS (
    SELECT store_id, format,
           0.50 * (CASE WHEN gmv_per_sqm IS NULL THEN NULL WHEN COUNT(*) OVER (PARTITION BY format) = 1 THEN 0.0 ELSE CAST(RANK() OVER (PARTITION BY format ORDER BY gmv_per_sqm ASC NULLS LAST) - 1 AS DOUBLE) / (COUNT(*) OVER (PARTITION BY format) - 1) END) + 0.30 * (CASE WHEN tickets_per_sqm IS NULL THEN NULL WHEN COUNT(*) OVER (PARTITION BY format) = 1 THEN 0.0 ELSE CAST(RANK() OVER (PARTITION BY format ORDER BY tickets_per_sqm ASC NULLS LAST) - 1 AS DOUBLE) / (COUNT(*) OVER (PARTITION BY format) - 1) END) + 0.20 * (CASE WHEN avg_ticket IS NULL THEN NULL WHEN COUNT(*) OVER (PARTITION BY format) = 1 THEN 0.0 ELSE CAST(RANK() OVER (PARTITION BY format ORDER BY avg_ticket ASC NULLS LAST) - 1 AS DOUBLE) / (COUNT(*) OVER (PARTITION BY format) - 1) END) AS "index"
    FROM totals
)
SELECT store_id, format, "index",
       CASE WHEN "index" IS NULL THEN NULL WHEN "index" >= 0.75 THEN 'HIGH' WHEN "index" >= 0.60 THEN 'TARGET'
            WHEN "index" < 0.25 THEN 'LOW' ELSE 'MID' END AS level
FROM idx
