-- Products and lines with unusable cost or price (DuckDB dialect).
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
SELECT 'COST_MISSING' AS rule, item_id AS record_id FROM product_catalog WHERE cost IS NULL
UNION ALL SELECT 'COST_ZERO', item_id FROM product_catalog WHERE cost = 0
UNION ALL SELECT 'ZERO_PRICE_NO_PROMO', l.transaction_item_id FROM rl l JOIN product_catalog p USING (item_id)
          WHERE l.rn = 1 AND l.unit_price = 0 AND NOT COALESCE(l.was_on_promo, FALSE)
UNION ALL SELECT 'PRICE_BELOW_COST', l.transaction_item_id FROM rl l JOIN product_catalog p USING (item_id)
          WHERE l.rn = 1 AND l.unit_price < p.cost
