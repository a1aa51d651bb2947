-- Rows breaking money rules (DuckDB dialect).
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
SELECT 'TOTAL_NOT_POSITIVE' AS rule, transaction_id AS record_id, CAST(total_amount AS DECIMAL(38,2)) AS value FROM rt WHERE rn = 1 AND total_amount <= 0
UNION ALL SELECT 'QUANTITY_NOT_POSITIVE', transaction_item_id, CAST(quantity AS DECIMAL(38,2)) FROM rl WHERE rn = 1 AND quantity <= 0
UNION ALL SELECT 'PRICE_NEGATIVE', transaction_item_id, CAST(unit_price AS DECIMAL(38,2)) FROM rl WHERE rn = 1 AND unit_price < 0
UNION ALL SELECT 'COST_NEGATIVE', item_id, CAST(cost AS DECIMAL(38,2)) FROM product_catalog WHERE cost < 0
