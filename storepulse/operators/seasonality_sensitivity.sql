-- Mean, sample standard deviation and coefficient of variation of weekly GMV per format (DuckDB dialect).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_tickets
),
t AS (
    SELECT store_id, total_amount, CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS d
    FROM ranked WHERE rn = 1 AND status = 'COMPLETED'
),
weekly AS (
    SELECT s.format, CAST(t.d - CAST(dayofweek(t.d) AS INTEGER) AS DATE) AS week_start, SUM(t.total_amount) AS gmv
    FROM t JOIN shops s ON s.store_id = t.store_id
    GROUP BY 1, 2
)
SELECT format, CAST(COUNT(*) AS BIGINT) AS weeks,
       CAST(AVG(gmv) AS DOUBLE) AS mean_weekly_gmv,
       STDDEV_SAMP(CAST(gmv AS DOUBLE)) AS sd_weekly_gmv,
       CASE WHEN AVG(gmv) = 0 THEN NULL
            ELSE STDDEV_SAMP(CAST(gmv AS DOUBLE)) / CAST(AVG(gmv) AS DOUBLE) END AS cv
FROM weekly
GROUP BY format
