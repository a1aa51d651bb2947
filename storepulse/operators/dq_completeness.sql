-- Open stores without completed sales on the latest business day (DuckDB dialect).
WITH rt AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_tickets
),
rl AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_item_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_ticket_lines
),
kt AS (
    SELECT *, CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS d FROM rt WHERE rn = 1 AND status = 'COMPLETED'
),
anchor AS (SELECT MAX(d) AS a FROM kt),
last AS (SELECT store_id, MAX(d) AS last_sale FROM kt GROUP BY store_id)
SELECT s.store_id, l.last_sale, CAST(anchor.a - l.last_sale AS INTEGER) AS days_silent, 'DATA_DELAYED' AS status
FROM shops s CROSS JOIN anchor LEFT JOIN last l ON l.store_id = s.store_id
WHERE s.opening_date IS NOT NULL AND s.opening_date <= anchor.a AND (l.last_sale IS NULL OR l.last_sale < anchor.a)
