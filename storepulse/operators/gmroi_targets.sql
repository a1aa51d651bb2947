-- Vendor-category GMROI against the floor and the category median (DuckDB dialect).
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
g AS (
    SELECT pl.vendor_id, pl.category, SUM(gmv) AS gmv, SUM(cost_total) AS cost,
           CAST(COUNT(DISTINCT item_id) AS BIGINT) AS active_skus, SUM(quantity) AS units
    FROM pl GROUP BY 1, 2
),
gm AS (
    SELECT g.vendor_id, COALESCE(v.vendor_name, 'VENDOR_NO_ENCONTRADO') AS vendor_name, g.category, g.gmv, g.cost,
           g.gmv - g.cost AS margin,
           CASE WHEN g.cost = 0 THEN NULL ELSE CAST(g.gmv - g.cost AS DOUBLE) / CAST(g.cost AS DOUBLE) END AS gmroi,
           g.active_skus, CAST(g.units AS DOUBLE) / span.days AS units_per_day
    FROM g CROSS JOIN span LEFT JOIN vendor_master v ON v.vendor_id = g.vendor_id
),
t AS (SELECT vendor_id, category, gmroi, quantile_cont(gmroi, 0.5) OVER (PARTITION BY category) AS category_p50 FROM gm)
SELECT vendor_id, category, gmroi, category_p50,
       COALESCE(gmroi < 1, FALSE) AS below_floor, COALESCE(gmroi < category_p50, FALSE) AS below_median,
       CASE WHEN COALESCE(gmroi < 1, FALSE) AND COALESCE(gmroi < category_p50, FALSE) THEN 'CRITICAL'
            WHEN COALESCE(gmroi < 1, FALSE) THEN 'FLOOR'
            WHEN COALESCE(gmroi < category_p50, FALSE) THEN 'MEDIAN' ELSE 'OK' END AS status
FROM t
