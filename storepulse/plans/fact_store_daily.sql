-- Store-day mart with GMV, tickets, units and productivity (DuckDB dialect).
WITH rt AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_tickets
),
kt AS (SELECT * FROM rt WHERE rn = 1 AND status = 'COMPLETED'),
rl AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_item_id ORDER BY ingestion_ts DESC) AS rn FROM pos_ticket_lines
),
units AS (SELECT transaction_id, SUM(quantity) AS units FROM rl WHERE rn = 1 GROUP BY transaction_id)
SELECT kt.store_id, CAST(kt.transaction_ts AT TIME ZONE 'UTC' AS DATE) AS sale_date, SUM(kt.total_amount) AS gmv,
       CAST(COUNT(*) AS BIGINT) AS tickets, CAST(COALESCE(SUM(u.units), 0) AS BIGINT) AS units,
       CAST(SUM(kt.total_amount) AS DOUBLE) / COUNT(*) AS avg_ticket,
       CAST(SUM(kt.total_amount) AS DOUBLE) / NULLIF(ANY_VALUE(s.size_sqm), 0) AS gmv_per_sqm,
       CAST(COUNT(*) AS DOUBLE) / NULLIF(ANY_VALUE(s.size_sqm), 0) AS tickets_per_sqm
FROM kt JOIN shops s ON s.store_id = kt.store_id LEFT JOIN units u ON u.transaction_id = kt.transaction_id
GROUP BY 1, 2
