-- Weekly GMV change per format, split into opening hours, tickets per open hour and average ticket.
WITH stores AS (
  SELECT store_id, format FROM shops WHERE store_id IN (SELECT store_id FROM store_calendar)
), t AS (
  SELECT *, CAST(timezone('UTC', transaction_ts) AS DATE) AS d FROM pos_tickets
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) = 1
), sales AS (
  SELECT format, d, total_amount FROM t JOIN stores USING (store_id) WHERE status = 'COMPLETED'
), weeks AS (
  SELECT CAST(w AS DATE) AS week_start FROM (
    SELECT unnest(generate_series(min(d) - CAST(dayofweek(min(d)) AS INTEGER), max(d), INTERVAL 7 DAY)) AS w, min(d) AS lo, max(d) AS hi FROM sales)
  WHERE CAST(w AS DATE) >= lo AND CAST(w AS DATE) + 6 <= hi
), sold AS (
  SELECT format, d - CAST(dayofweek(d) AS INTEGER) AS week_start, sum(total_amount) AS gmv, count(*) AS n FROM sales GROUP BY 1, 2
), hours AS (
  SELECT format, calendar_date - CAST(dayofweek(calendar_date) AS INTEGER) AS week_start, sum(epoch(closes_at) - epoch(opens_at)) / 3600 AS h
  FROM store_calendar JOIN stores USING (store_id) WHERE closes_at > opens_at GROUP BY 1, 2
), figures AS (
  SELECT f.format, w.week_start, coalesce(s.gmv, 0) AS gmv, coalesce(s.n, 0) AS n, coalesce(h.h, 0) AS h
  FROM (SELECT DISTINCT format FROM stores) f CROSS JOIN weeks w LEFT JOIN sold s USING (format, week_start) LEFT JOIN hours h USING (format, week_start)
), pairs AS (
  SELECT *, lag(gmv) OVER p AS gmv0, lag(n) OVER p AS n0, lag(h) OVER p AS h0 FROM figures WINDOW p AS (PARTITION BY format ORDER BY week_start)
), usable AS (
  SELECT *, n > 0 AND n0 > 0 AND h > 0 AND h0 > 0 AS known FROM pairs WHERE gmv0 IS NOT NULL
)
SELECT format, week_start, gmv, gmv - gmv0 AS change,
       CASE WHEN known THEN (h - h0) * (n0 / h0) * (gmv0::DOUBLE / n0) END AS hours_effect,
       CASE WHEN known THEN h * (n / h - n0 / h0) * (gmv0::DOUBLE / n0) END AS traffic_effect,
       CASE WHEN known THEN h * (n / h) * (gmv::DOUBLE / n - gmv0::DOUBLE / n0) END AS ticket_effect
FROM usable
