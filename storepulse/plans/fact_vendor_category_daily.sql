-- Vendor by category by region by day mart (DuckDB dialect).
WITH rt AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_tickets
),
kt AS (SELECT * FROM rt WHERE rn = 1 AND status = 'COMPLETED'),
rl AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_item_id ORDER BY ingestion_ts DESC) AS rn FROM pos_ticket_lines
),
j AS (
    SELECT p.vendor_id, p.category, s.region, CAST(kt.transaction_ts AT TIME ZONE 'UTC' AS DATE) AS sale_date,
           l.item_id, l.quantity, l.quantity * l.unit_price AS gmv, l.quantity * p.cost AS cost
    FROM rl l JOIN kt ON kt.transaction_id = l.transaction_id
    JOIN shops s ON s.store_id = kt.store_id JOIN product_catalog p ON p.item_id = l.item_id
    WHERE l.rn = 1
)
SELECT vendor_id, category, region, sale_date, SUM(gmv) AS gmv, SUM(cost) AS cost, SUM(gmv) - SUM(cost) AS margin,
       CASE WHEN SUM(cost) = 0 THEN NULL ELSE CAST(SUM(gmv) - SUM(cost) AS DOUBLE) / CAST(SUM(cost) AS DOUBLE) END AS gmroi,
       CAST(COUNT(DISTINCT item_id) AS BIGINT) AS active_skus, CAST(SUM(quantity) AS BIGINT) AS units
FROM j GROUP BY 1, 2, 3, 4
