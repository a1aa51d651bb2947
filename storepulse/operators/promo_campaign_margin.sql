-- Margin of promoted and regular lines per campaign and category inside store campaign windows (DuckDB dialect).
WITH rt AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_tickets
),
kt AS (
    SELECT transaction_id, store_id, CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS d
    FROM rt WHERE rn = 1 AND status = 'COMPLETED'
),
rl AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_item_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_ticket_lines
),
pl AS (
    SELECT l.transaction_item_id, t.store_id, t.d, p.category, l.was_on_promo AS promo, l.quantity,
           l.quantity * l.unit_price AS gmv, l.quantity * p.cost AS cost_total
    FROM rl l
    JOIN kt t ON t.transaction_id = l.transaction_id
    JOIN product_catalog p ON p.item_id = l.item_id
    WHERE l.rn = 1 AND l.was_on_promo IS NOT NULL
),
camp AS (
    SELECT DISTINCT a.promo_name, pl.transaction_item_id, pl.category, pl.promo, pl.quantity, pl.gmv, pl.cost_total
    FROM pl JOIN promo_assignments a
      ON a.store_id = pl.store_id AND a.start_date <= pl.d AND pl.d <= a.end_date
),
s AS (
    SELECT promo_name, category,
           SUM(CASE WHEN promo THEN quantity END) AS promo_units,
           SUM(CASE WHEN promo THEN gmv END) AS promo_gmv,
           SUM(CASE WHEN promo AND cost_total IS NOT NULL THEN gmv - cost_total END) AS promo_margin,
           SUM(CASE WHEN promo AND cost_total IS NOT NULL THEN gmv END) AS promo_costed,
           SUM(CASE WHEN NOT promo THEN quantity END) AS non_promo_units,
           SUM(CASE WHEN NOT promo THEN gmv END) AS non_promo_gmv,
           SUM(CASE WHEN NOT promo AND cost_total IS NOT NULL THEN gmv - cost_total END) AS non_promo_margin,
           SUM(CASE WHEN NOT promo AND cost_total IS NOT NULL THEN gmv END) AS non_promo_costed
    FROM camp GROUP BY promo_name, category
)
SELECT promo_name, category, promo_units, promo_gmv, promo_margin,
       CAST(promo_margin AS DOUBLE) / NULLIF(CAST(promo_costed AS DOUBLE), 0) AS promo_margin_rate,
       non_promo_units, non_promo_gmv, non_promo_margin,
       CAST(non_promo_margin AS DOUBLE) / NULLIF(CAST(non_promo_costed AS DOUBLE), 0) AS non_promo_margin_rate
FROM s
