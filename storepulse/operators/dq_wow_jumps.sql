-- Store weeks with a week-over-week GMV change beyond three deviations (DuckDB dialect).
WITH rt AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_tickets
),
rl AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_item_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_ticket_lines
),
kt AS (
    SELECT *, CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS d FROM rt WHERE rn = 1 AND status = 'COMPLETED'
),
wk AS (
    SELECT kt.store_id, CAST(kt.d - CAST(dayofweek(kt.d) AS INTEGER) AS DATE) AS week_start, SUM(kt.total_amount) AS gmv
    FROM kt JOIN shops s ON s.store_id = kt.store_id GROUP BY 1, 2
),
ch AS (
    SELECT a.store_id, a.week_start, CAST(a.gmv - p.gmv AS DOUBLE) AS change
    FROM wk a LEFT JOIN wk p ON p.store_id = a.store_id AND p.week_start = CAST(a.week_start - 7 AS DATE)
),
st AS (
    SELECT *, AVG(change) OVER (PARTITION BY store_id) AS mean_change, STDDEV_SAMP(change) OVER (PARTITION BY store_id) AS sd_change FROM ch
)
SELECT store_id, week_start, change, mean_change, sd_change FROM st
WHERE sd_change > 0 AND abs(change - mean_change) > 3 * sd_change
