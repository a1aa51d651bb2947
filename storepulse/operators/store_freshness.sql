-- Minutes since the last completed sale per store, judged against the usual trade at that hour (DuckDB dialect).
WITH nowt AS (SELECT MAX(transaction_ts AT TIME ZONE 'UTC') AS now FROM pos_tickets),
rt AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn FROM pos_tickets
),
kt AS (
    SELECT store_id, transaction_ts AT TIME ZONE 'UTC' AS ts, CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS d
    FROM rt, nowt WHERE rn = 1 AND status = 'COMPLETED' AND transaction_ts AT TIME ZONE 'UTC' <= nowt.now
),
nw AS (
    SELECT now, CAST(CAST(now AS DATE) - CAST(dayofweek(CAST(now AS DATE)) AS INTEGER) AS DATE) AS now_week,
           dayofweek(CAST(now AS DATE)) AS now_dow, hour(now) AS now_hour FROM nowt
),
per_store AS (
    SELECT kt.store_id, MAX(kt.ts) AS last_sale_ts,
           CAST(MIN(kt.d) - CAST(dayofweek(MIN(kt.d)) AS INTEGER) AS DATE) AS first_week,
           COUNT(CASE WHEN dayofweek(kt.d) = nw.now_dow AND hour(kt.ts) = nw.now_hour
                       AND CAST(kt.d - CAST(dayofweek(kt.d) AS INTEGER) AS DATE) < nw.now_week THEN 1 END) AS slot_tickets
    FROM kt CROSS JOIN nw GROUP BY kt.store_id
),
j AS (
    SELECT s.store_id, p.last_sale_ts,
           CAST(floor(epoch_us(nw.now) / 60000000.0 - epoch_us(p.last_sale_ts) / 60000000.0) AS BIGINT) AS minutes_silent,
           CASE WHEN (nw.now_week - 7 - p.first_week) / 7 + 1 > 0
                THEN p.slot_tickets / ((nw.now_week - 7 - p.first_week) / 7 + 1) END AS hist_mean
    FROM shops s CROSS JOIN nw LEFT JOIN per_store p ON p.store_id = s.store_id
)
SELECT store_id, last_sale_ts, minutes_silent, hist_mean,
       CASE WHEN last_sale_ts IS NULL THEN 'NO_HISTORY' WHEN hist_mean = 0 THEN 'CLOSED_HOUR'
            WHEN minutes_silent >= 120 THEN 'CRITICAL' WHEN minutes_silent >= 90 THEN 'WARNING' ELSE 'OK' END AS status
FROM j
