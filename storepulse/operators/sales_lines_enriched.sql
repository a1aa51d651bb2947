-- Line-grain sales joining kept lines to kept completed tickets, shops and products (DuckDB dialect).
WITH rt AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_tickets
),
rl AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_item_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_ticket_lines
),
j AS (
    SELECT l.transaction_item_id, l.transaction_id, CAST(t.transaction_ts AT TIME ZONE 'UTC' AS DATE) AS sale_date,
           t.store_id, s.format, s.country, NULLIF(t.customer_id, '') AS customer_id, l.item_id, p.category,
           p.vendor_id, l.quantity, l.unit_price, l.was_on_promo,
           CAST(l.quantity * l.unit_price AS DECIMAL(38,2)) AS gmv,
           CAST(l.quantity * p.cost AS DECIMAL(38,2)) AS cost_total
    FROM rl l
    JOIN rt t ON t.transaction_id = l.transaction_id AND t.rn = 1 AND t.status = 'COMPLETED'
    JOIN shops s ON s.store_id = t.store_id
    JOIN product_catalog p ON p.item_id = l.item_id
    WHERE l.rn = 1
)
SELECT transaction_item_id, transaction_id, sale_date,
       CAST(sale_date - CAST(dayofweek(sale_date) AS INTEGER) AS DATE) AS week_start,
       CAST(date_trunc('month', sale_date) AS DATE) AS month,
       store_id, format, country, customer_id, item_id, category, vendor_id, quantity, unit_price,
       was_on_promo, gmv, cost_total
FROM j
