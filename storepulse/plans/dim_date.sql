-- Calendar dimension over the sales span (DuckDB dialect).
WITH span AS (
    SELECT MIN(CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE)) AS a, MAX(CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE)) AS b FROM pos_tickets
),
days AS (SELECT CAST(g.d AS DATE) AS date FROM span, generate_series(span.a, span.b, INTERVAL 1 DAY) AS g(d))
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS BIGINT) AS date_key, date,
       CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, CAST(month(date) AS INTEGER) AS month,
       monthname(date) AS month_name, CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start,
       CAST(weekofyear(date) AS INTEGER) AS iso_week, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
       CAST(last_day(date) AS DATE) AS month_end, dayofweek(date) IN (0, 6) AS is_weekend
FROM days
