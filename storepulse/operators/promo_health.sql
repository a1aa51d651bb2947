-- Per category, whether promotions raise units, ticket, margin or repurchase (DuckDB dialect).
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
cells AS (
    SELECT transaction_id, category, customer_id, transaction_ts, BOOL_OR(was_on_promo) AS promo,
           SUM(quantity) AS units, SUM(gmv) AS gmv, SUM(quantity * (unit_price - cost)) AS margin
    FROM pl GROUP BY transaction_id, category, customer_id, transaction_ts
),
rep AS (
    SELECT c.*,
           CASE WHEN c.customer_id IS NULL THEN NULL
                ELSE EXISTS (SELECT 1 FROM cells o WHERE o.customer_id = c.customer_id AND o.category = c.category
                             AND o.transaction_ts > c.transaction_ts
                             AND o.transaction_ts <= c.transaction_ts + INTERVAL 30 DAY) END AS repurchase
    FROM cells c
),
s AS (
    SELECT category,
           AVG(CASE WHEN promo THEN units END) AS pu, AVG(CASE WHEN NOT promo THEN units END) AS nu,
           AVG(CASE WHEN promo THEN gmv END) AS pg, AVG(CASE WHEN NOT promo THEN gmv END) AS ng,
           AVG(CASE WHEN promo THEN margin END) AS pm, AVG(CASE WHEN NOT promo THEN margin END) AS nm,
           AVG(CASE WHEN promo THEN CAST(repurchase AS DOUBLE) END) AS pr,
           AVG(CASE WHEN NOT promo THEN CAST(repurchase AS DOUBLE) END) AS nr
    FROM rep GROUP BY category
)
SELECT category, COALESCE(pu > nu, FALSE) AS raises_units, COALESCE(pg > ng, FALSE) AS raises_ticket,
       COALESCE(pm > nm, FALSE) AS raises_margin, COALESCE(pr > nr, FALSE) AS raises_repurchase,
       COALESCE(pu > nu, FALSE) OR COALESCE(pg > ng, FALSE) OR COALESCE(pm > nm, FALSE) OR COALESCE(pr > nr, FALSE) AS healthy
FROM s
