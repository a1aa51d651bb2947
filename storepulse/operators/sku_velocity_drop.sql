-- SKUs whose last-week velocity fell below their prior four-week average (DuckDB dialect).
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
lw AS (SELECT CAST(anchor - CAST(dayofweek(anchor) AS INTEGER) AS DATE) AS last_week FROM span),
weekly AS (
    SELECT item_id, category, week_start, SUM(quantity) AS units FROM pl GROUP BY 1, 2, 3
),
items AS (
    SELECT w.item_id, w.category,
           COALESCE(SUM(CASE WHEN w.week_start = lw.last_week THEN w.units END), 0) / 7.0 AS velocity_last_week,
           COALESCE(SUM(CASE WHEN w.week_start BETWEEN CAST(lw.last_week - 28 AS DATE) AND CAST(lw.last_week - 7 AS DATE)
                             THEN w.units END), 0) / 7.0 / 4 AS avg4
    FROM weekly w CROSS JOIN lw
    GROUP BY 1, 2
),
pos AS (SELECT *, quantile_cont(avg4, 0.5) OVER (PARTITION BY category) AS category_p50 FROM items WHERE avg4 > 0)
SELECT item_id, category, velocity_last_week, avg4, velocity_last_week / avg4 - 1 AS drop_pct, category_p50
FROM pos WHERE velocity_last_week < 0.7 * avg4
