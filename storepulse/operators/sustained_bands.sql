-- Runs of weeks below P25 or at or above P75 (DuckDB dialect).
WITH rt AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_tickets
),
kt AS (
    SELECT transaction_id, store_id, total_amount, CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS d
    FROM rt WHERE rn = 1 AND status = 'COMPLETED'
),
kpis AS (
    SELECT kt.store_id, s.format, CAST(kt.d - CAST(dayofweek(kt.d) AS INTEGER) AS DATE) AS week_start,
           SUM(kt.total_amount) AS gmv, CAST(COUNT(*) AS BIGINT) AS tickets,
           CAST(SUM(kt.total_amount) AS DOUBLE) / NULLIF(ANY_VALUE(s.size_sqm), 0) AS gmv_per_sqm,
           CAST(COUNT(*) AS DOUBLE) / NULLIF(ANY_VALUE(s.size_sqm), 0) AS tickets_per_sqm,
           CAST(SUM(kt.total_amount) AS DOUBLE) / COUNT(*) AS avg_ticket
    FROM kt JOIN shops s ON s.store_id = kt.store_id
    GROUP BY 1, 2, 3
),
bands AS (
    SELECT store_id, format, week_start, gmv_per_sqm,
           quantile_cont(gmv_per_sqm, 0.25) OVER w AS p25,
           quantile_cont(gmv_per_sqm, 0.50) OVER w AS p50,
           quantile_cont(gmv_per_sqm, 0.75) OVER w AS p75
    FROM kpis WINDOW w AS (PARTITION BY format, week_start)
),
banded AS (
    SELECT *, CASE WHEN gmv_per_sqm IS NULL THEN NULL WHEN gmv_per_sqm < p25 THEN 'BELOW_P25'
                   WHEN gmv_per_sqm < p50 THEN 'P25_P50' WHEN gmv_per_sqm < p75 THEN 'P50_P75'
                   ELSE 'AT_OR_ABOVE_P75' END AS band
    FROM bands
),
marked AS (
    SELECT store_id, week_start, CASE band WHEN 'BELOW_P25' THEN 'LOW_2W' ELSE 'HIGH_4W' END AS kind
    FROM banded WHERE band IN ('BELOW_P25', 'AT_OR_ABOVE_P75')
),
runs AS (
    SELECT *, CASE WHEN LAG(week_start) OVER (PARTITION BY store_id, kind ORDER BY week_start) = CAST(week_start - 7 AS DATE)
                   THEN 0 ELSE 1 END AS starts
    FROM marked
),
numbered AS (
    SELECT *, SUM(starts) OVER (PARTITION BY store_id, kind ORDER BY week_start) AS run_id FROM runs
)
SELECT store_id, kind, MIN(week_start) AS run_start, MAX(week_start) AS run_end, CAST(COUNT(*) AS INTEGER) AS weeks
FROM numbered GROUP BY store_id, kind, run_id
HAVING COUNT(*) >= CASE WHEN kind = 'LOW_2W' THEN 2 ELSE 4 END
