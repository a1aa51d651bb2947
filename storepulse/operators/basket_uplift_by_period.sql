-- Promotion basket uplift per category and Sunday week (DuckDB dialect).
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
    SELECT transaction_id, category, week_start, BOOL_OR(was_on_promo) AS promo, SUM(quantity) AS units, SUM(gmv) AS gmv
    FROM pl GROUP BY transaction_id, category , week_start
),
s AS (SELECT week_start, category, CAST(COUNT(CASE WHEN promo THEN 1 END) AS BIGINT) AS promo_tickets,
       CAST(COUNT(CASE WHEN NOT promo THEN 1 END) AS BIGINT) AS non_promo_tickets,
       CAST(AVG(CASE WHEN promo THEN gmv END) AS DOUBLE) AS promo_avg_gmv,
       CAST(AVG(CASE WHEN NOT promo THEN gmv END) AS DOUBLE) AS non_promo_avg_gmv,
       CAST(AVG(CASE WHEN promo THEN units END) AS DOUBLE) AS promo_avg_units,
       CAST(AVG(CASE WHEN NOT promo THEN units END) AS DOUBLE) AS non_promo_avg_units FROM cells GROUP BY week_start, category),
u AS (SELECT *, promo_avg_gmv / NULLIF(non_promo_avg_gmv, 0) - 1 AS ticket_uplift,
             promo_avg_units / NULLIF(non_promo_avg_units, 0) - 1 AS unit_uplift FROM s)
SELECT week_start, category, promo_tickets, non_promo_tickets, ticket_uplift, unit_uplift,
       CASE WHEN ticket_uplift > 0 AND unit_uplift > 0 THEN 'BASKET_UPLIFT_COMPRA_ADICIONAL'
            WHEN unit_uplift > 0 AND ticket_uplift <= 0 THEN 'UPLIFT_UNIDADES_PERO_TICKET_NO_CRECE'
            WHEN ticket_uplift <= 0 AND unit_uplift <= 0 THEN 'SIN_UPLIFT_POSIBLE_DESCUENTO'
            ELSE 'MIXTO_REVISAR_MARGEN' END AS label
FROM u
