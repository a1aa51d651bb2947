-- Average unit price on versus off promotion per category (DuckDB dialect).
WITH rt AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_tickets
),
kt AS (
    SELECT transaction_id, transaction_ts, store_id, NULLIF(customer_id, '') AS customer_id,
           CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS d
    FROM rt WHERE rn = 1 AND status = 'COMPLETED'
),
rl AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_item_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_ticket_lines
),
pl AS (
    SELECT l.transaction_id, t.transaction_ts, t.store_id, t.customer_id, t.d,
           CAST(t.d - CAST(dayofweek(t.d) AS INTEGER) AS DATE) AS week_start,
           l.item_id, p.category, p.vendor_id, p.cost, l.quantity, l.unit_price, l.was_on_promo,
           l.quantity * l.unit_price AS gmv, l.quantity * p.cost AS cost_total
    FROM rl l
    JOIN kt t ON t.transaction_id = l.transaction_id
    JOIN product_catalog p ON p.item_id = l.item_id
    WHERE l.rn = 1
),
span AS (SELECT MAX(d) - MIN(d) + 1 AS days, MAX(d) AS anchor FROM kt),
s AS (
    SELECT category,
           CAST(SUM(CASE WHEN was_on_promo THEN gmv END) AS DOUBLE) / NULLIF(SUM(CASE WHEN was_on_promo THEN quantity END), 0) AS promo_avg_unit_price,
           CAST(SUM(CASE WHEN NOT was_on_promo THEN gmv END) AS DOUBLE) / NULLIF(SUM(CASE WHEN NOT was_on_promo THEN quantity END), 0) AS non_promo_avg_unit_price,
           CAST(COALESCE(SUM(CASE WHEN was_on_promo THEN gmv END), 0) AS DECIMAL(38,2)) AS promo_gmv
    FROM pl GROUP BY category
)
SELECT category, promo_avg_unit_price, non_promo_avg_unit_price,
       (promo_avg_unit_price - non_promo_avg_unit_price) / NULLIF(non_promo_avg_unit_price, 0) AS discount_proxy, promo_gmv
FROM s
