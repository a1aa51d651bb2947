-- Historical tickets per store, weekday and UTC hour over the store's active weeks (DuckDB dialect).
WITH rt AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn FROM pos_tickets
),
kt AS (
    SELECT store_id, transaction_ts AT TIME ZONE 'UTC' AS ts, CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS d
    FROM rt WHERE rn = 1 AND status = 'COMPLETED'
),
stores AS (
    SELECT store_id,
           (CAST(MAX(d) - CAST(dayofweek(MAX(d)) AS INTEGER) AS DATE) - CAST(MIN(d) - CAST(dayofweek(MIN(d)) AS INTEGER) AS DATE)) / 7 + 1 AS weeks
    FROM kt GROUP BY store_id
),
grid AS (
    SELECT s.store_id, s.weeks, CAST(dw AS INTEGER) AS day_of_week, CAST(h AS INTEGER) AS hour
    FROM stores s, range(1, 8) AS a(dw), range(0, 24) AS b(h)
),
counts AS (
    SELECT store_id, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour, COUNT(*) AS n
    FROM kt GROUP BY 1, 2, 3
)
SELECT g.store_id, g.day_of_week, g.hour, CAST(COALESCE(c.n, 0) AS BIGINT) AS tickets,
       COALESCE(c.n, 0) / g.weeks AS mean_per_week, COALESCE(c.n, 0) > 0 AS open
FROM grid g LEFT JOIN counts c USING (store_id, day_of_week, hour)
