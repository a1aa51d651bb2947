-- Store-item pairs exactly two days without a sale at the anchor (DuckDB dialect).
WITH rt AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_tickets
),
rl AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_item_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_ticket_lines
),
sales AS (
    SELECT t.store_id, l.item_id, CAST(t.transaction_ts AT TIME ZONE 'UTC' AS DATE) AS d,
           l.quantity, l.quantity * l.unit_price AS gmv
    FROM rl l
    JOIN rt t ON t.transaction_id = l.transaction_id AND t.rn = 1 AND t.status = 'COMPLETED'
    JOIN shops s ON s.store_id = t.store_id
    JOIN product_catalog p ON p.item_id = l.item_id
    WHERE l.rn = 1
),
daily AS (
    SELECT store_id, item_id, d, SUM(quantity) AS units, SUM(gmv) AS gmv FROM sales GROUP BY 1, 2, 3
),
params AS (SELECT MAX(d) AS anchor FROM daily),
last_sale AS (
    SELECT store_id, item_id, MAX(d) AS last_sale FROM daily GROUP BY 1, 2
),
flagged AS (
    SELECT ls.store_id, ls.item_id, ls.last_sale,
           (SELECT SUM(ds.units) FROM daily ds WHERE ds.store_id = ls.store_id AND ds.item_id = ls.item_id
              AND ds.d BETWEEN ls.last_sale - 27 AND ls.last_sale) / 28.0 AS avg_daily_units,
           CAST((SELECT SUM(ds.gmv) FROM daily ds WHERE ds.store_id = ls.store_id AND ds.item_id = ls.item_id
              AND ds.d BETWEEN ls.last_sale - 27 AND ls.last_sale) AS DOUBLE) / 28.0 AS avg_daily_gmv
    FROM last_sale ls CROSS JOIN params
    WHERE ls.last_sale = CAST(params.anchor - 3 AS DATE)
)
SELECT store_id, item_id, last_sale, avg_daily_units, avg_daily_gmv,
       CAST(ROW_NUMBER() OVER (ORDER BY avg_daily_gmv DESC, store_id, item_id) AS INTEGER) AS rank
FROM flagged WHERE avg_daily_units > 0
