-- Ticket GMV per store format per Sunday week (DuckDB dialect).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_tickets
),
t AS (
    SELECT store_id, total_amount, CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS d
    FROM ranked WHERE rn = 1 AND status = 'COMPLETED'
)
SELECT s.format, CAST(t.d - CAST(dayofweek(t.d) AS INTEGER) AS DATE) AS week_start,
       SUM(t.total_amount) AS gmv, CAST(COUNT(*) AS BIGINT) AS tickets
FROM t JOIN shops s ON s.store_id = t.store_id
GROUP BY 1, 2
