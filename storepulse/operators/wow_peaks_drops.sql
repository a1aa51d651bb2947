-- Three largest week-over-week rises and falls of chain GMV (DuckDB dialect).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_tickets
),
t AS (
    SELECT store_id, total_amount, CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS d
    FROM ranked WHERE rn = 1 AND status = 'COMPLETED'
),
weekly AS (
    SELECT CAST(t.d - CAST(dayofweek(t.d) AS INTEGER) AS DATE) AS week_start, SUM(t.total_amount) AS gmv
    FROM t JOIN shops s ON s.store_id = t.store_id
    GROUP BY 1
),
changes AS (
    SELECT week_start, gmv, gmv - LAG(gmv) OVER (ORDER BY week_start) AS change,
           CAST(gmv - LAG(gmv) OVER (ORDER BY week_start) AS DOUBLE)
             / CAST(LAG(gmv) OVER (ORDER BY week_start) AS DOUBLE) AS change_pct
    FROM weekly
),
picked AS (
    SELECT 'PEAK' AS kind, ROW_NUMBER() OVER (ORDER BY change DESC, week_start) AS rank, week_start, gmv, change, change_pct
    FROM changes WHERE change IS NOT NULL
    UNION ALL
    SELECT 'DROP' AS kind, ROW_NUMBER() OVER (ORDER BY change ASC, week_start) AS rank, week_start, gmv, change, change_pct
    FROM changes WHERE change IS NOT NULL
)
SELECT kind, CAST(rank AS INTEGER) AS rank, week_start, gmv, change, change_pct FROM picked WHERE rank <= 3
