-- Orphan references with the number of referencing rows (DuckDB dialect).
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
)
SELECT 'STORE_NOT_IN_SHOPS' AS rule, store_id AS missing_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM rt WHERE rn = 1 AND store_id NOT IN (SELECT store_id FROM shops) GROUP BY store_id
UNION ALL
SELECT 'TICKET_NOT_FOUND', transaction_id, CAST(COUNT(*) AS BIGINT)
FROM rl WHERE rn = 1 AND transaction_id NOT IN (SELECT transaction_id FROM pos_tickets) GROUP BY transaction_id
UNION ALL
SELECT 'ITEM_NOT_IN_CATALOG', item_id, CAST(COUNT(*) AS BIGINT)
FROM rl WHERE rn = 1 AND item_id NOT IN (SELECT item_id FROM product_catalog) GROUP BY item_id
UNION ALL
SELECT 'VENDOR_NOT_IN_MASTER', vendor_id, CAST(COUNT(*) AS BIGINT)
FROM product_catalog WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM vendor_master) GROUP BY vendor_id
