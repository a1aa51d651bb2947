-- Certified daily store ranking: valid tickets only, unreconciled ones at the value of their lines.
WITH t AS (
  SELECT *, CAST(timezone('UTC', transaction_ts) AS DATE) AS sale_date FROM pos_tickets
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) = 1
), l AS (
  SELECT * FROM pos_ticket_lines
  QUALIFY row_number() OVER (PARTITION BY transaction_item_id ORDER BY ingestion_ts DESC) = 1
), lv AS (
  SELECT transaction_id, sum(quantity * unit_price) AS lines_value FROM l WHERE quantity > 0 AND unit_price >= 0 GROUP BY 1
), daily AS (
  SELECT store_id, sale_date, count(*) AS tickets,
         sum(CASE WHEN abs(total_amount - lines_value) > 0.01 THEN lines_value ELSE total_amount END) AS gmv
  FROM t LEFT JOIN lv USING (transaction_id)
  WHERE status = 'COMPLETED' AND total_amount > 0 AND store_id IN (SELECT store_id FROM shops)
  GROUP BY 1, 2
), days AS (
  SELECT CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS sale_date FROM daily
), grid AS (
  SELECT store_id, sale_date FROM days JOIN shops ON opening_date <= sale_date
  UNION SELECT store_id, sale_date FROM daily
), closed AS (
  SELECT DISTINCT store_id, calendar_date AS sale_date FROM store_calendar WHERE opens_at IS NULL OR closes_at IS NULL
), figures AS (
  SELECT g.sale_date, g.store_id, s.format,
         CASE WHEN d.tickets > 0 THEN 'CERTIFIED' WHEN c.store_id IS NOT NULL THEN 'CLOSED' ELSE 'DATA_DELAYED' END AS status,
         coalesce(d.gmv, 0) AS gmv, coalesce(d.tickets, 0) AS tickets,
         CAST(d.gmv AS DOUBLE) / nullif(s.size_sqm, 0) AS gmv_per_sqm
  FROM grid g JOIN shops s USING (store_id) LEFT JOIN daily d USING (store_id, sale_date) LEFT JOIN closed c USING (store_id, sale_date)
)
SELECT *, CASE WHEN gmv_per_sqm IS NOT NULL
               THEN rank() OVER (PARTITION BY sale_date, format ORDER BY gmv_per_sqm DESC NULLS LAST) END AS rank
FROM figures
