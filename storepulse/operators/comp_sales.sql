-- Like-for-like year-to-date ticket GMV per comparable store (DuckDB dialect).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_tickets
),
t AS (
    SELECT store_id, status, total_amount, CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS d
    FROM ranked WHERE rn = 1
),
params AS (
    SELECT max(d) AS anchor, CAST(date_trunc('year', max(d)) AS DATE) AS cur_start FROM t
),
bounds AS (
    SELECT anchor, cur_start,
           CAST(cur_start - INTERVAL 1 YEAR AS DATE) AS prior_start,
           CAST(anchor - INTERVAL 1 YEAR AS DATE) AS prior_end,
           CAST(cur_start - INTERVAL 13 MONTH AS DATE) AS open_limit
    FROM params
),
per_store AS (
    SELECT t.store_id,
           SUM(CASE WHEN t.d BETWEEN b.cur_start AND b.anchor THEN t.total_amount END) AS cur,
           SUM(CASE WHEN t.d BETWEEN b.prior_start AND b.prior_end THEN t.total_amount END) AS prior
    FROM t CROSS JOIN bounds b
    WHERE t.status = 'COMPLETED'
    GROUP BY t.store_id
),
q AS (
    SELECT s.country, s.format, p.store_id, s.store_name, p.cur, p.prior
    FROM per_store p
    JOIN shops s ON s.store_id = p.store_id
    CROSS JOIN bounds b
    WHERE s.opening_date IS NOT NULL AND s.opening_date <= b.open_limit
      AND p.cur > 0 AND p.prior > 0
)
SELECT country, format,
       SUM(cur) OVER w AS format_gmv_current,
       SUM(prior) OVER w AS format_gmv_prior,
       CAST(SUM(cur) OVER w - SUM(prior) OVER w AS DOUBLE) / CAST(SUM(prior) OVER w AS DOUBLE) AS format_growth,
       store_id, store_name,
       cur AS store_gmv_current, prior AS store_gmv_prior,
       CAST(cur - prior AS DOUBLE) / CAST(prior AS DOUBLE) AS store_growth,
       RANK() OVER (PARTITION BY country, format
                    ORDER BY CAST(cur - prior AS DOUBLE) / CAST(prior AS DOUBLE) DESC) AS growth_rank
FROM q
WINDOW w AS (PARTITION BY country, format)
