-- Typed, deduplicated ticket-line staging without unknown tickets or items (DuckDB dialect).
WITH acc AS (
    SELECT l.* FROM pos_ticket_lines l
    WHERE l.transaction_id IN (SELECT transaction_id FROM pos_tickets)
      AND l.item_id IN (SELECT item_id FROM product_catalog)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_item_id ORDER BY ingestion_ts DESC) AS rn FROM acc
)
SELECT transaction_item_id, transaction_id, item_id, quantity, unit_price, was_on_promo,
       CAST(quantity * unit_price AS DECIMAL(38,2)) AS line_gmv, ingestion_ts,
       CAST(ingestion_ts AT TIME ZONE 'UTC' AS DATE) AS ingestion_date
FROM ranked WHERE rn = 1
