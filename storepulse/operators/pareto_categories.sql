-- Per format, the categories that together reach 80 percent of line GMV (DuckDB dialect).
WITH rt AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_tickets
),
rl AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_item_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_ticket_lines
),
sales AS (
    SELECT s.format, p.category, l.quantity * l.unit_price AS gmv
    FROM rl l
    JOIN rt t ON t.transaction_id = l.transaction_id AND t.rn = 1 AND t.status = 'COMPLETED'
    JOIN shops s ON s.store_id = t.store_id
    JOIN product_catalog p ON p.item_id = l.item_id
    WHERE l.rn = 1
),
cat AS (
    SELECT format, category, SUM(gmv) AS gmv FROM sales GROUP BY 1, 2
),
cum AS (
    SELECT format, category, gmv,
           ROW_NUMBER() OVER w AS position,
           SUM(gmv) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_gmv,
           SUM(gmv) OVER (PARTITION BY format) AS total_gmv
    FROM cat
    WINDOW w AS (PARTITION BY format ORDER BY gmv DESC, category)
),
pct AS (
    SELECT *, CAST(cum_gmv AS DOUBLE) / CAST(total_gmv AS DOUBLE) AS cum_pct FROM cum
)
SELECT format, category, CAST(position AS INTEGER) AS position, gmv, cum_gmv, total_gmv, cum_pct
FROM (SELECT *, COALESCE(LAG(cum_pct) OVER (PARTITION BY format ORDER BY position), 0.0) AS prev_pct FROM pct)
WHERE prev_pct < 0.8
