-- Items that at least half of a store's peers sold in the last three months, but the store did not.
WITH t AS (
  SELECT *, CAST(timezone('UTC', transaction_ts) AS DATE) AS day FROM pos_tickets
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) = 1
), l AS (
  SELECT * FROM pos_ticket_lines
  QUALIFY row_number() OVER (PARTITION BY transaction_item_id ORDER BY ingestion_ts DESC) = 1
), sold AS (
  SELECT store_id, country, format, item_id, category, day, quantity * unit_price AS gmv,
         day > (SELECT max(day) - INTERVAL 3 MONTH FROM t) AS recent
  FROM l JOIN t USING (transaction_id) JOIN shops USING (store_id) JOIN product_catalog USING (item_id)
  WHERE status = 'COMPLETED'
), stores AS (
  SELECT store_id, country, format, sum(gmv) AS gmv FROM sold WHERE recent GROUP BY ALL
), items AS (
  SELECT store_id, country, format, item_id, category, sum(gmv) AS gmv FROM sold WHERE recent GROUP BY ALL
), peers AS (
  SELECT s.store_id, s.gmv, count(*) AS peers, sum(p.gmv) AS peers_gmv
  FROM stores s JOIN stores p ON s.country = p.country AND s.format = p.format AND s.store_id <> p.store_id GROUP BY ALL
), offers AS (
  SELECT s.store_id, i.item_id, i.category, count(*) AS peers_selling, sum(i.gmv) AS item_gmv
  FROM stores s JOIN items i ON s.country = i.country AND s.format = i.format AND s.store_id <> i.store_id GROUP BY ALL
)
SELECT o.store_id, o.item_id, o.category, peers, peers_selling,
       CAST(gmv AS DOUBLE) * CAST(item_gmv AS DOUBLE) / nullif(CAST(peers_gmv AS DOUBLE), 0) AS expected_gmv,
       (SELECT max(day) FROM sold x WHERE x.store_id = o.store_id AND x.item_id = o.item_id) AS last_sale
FROM offers o JOIN peers USING (store_id) ANTI JOIN items i ON i.store_id = o.store_id AND i.item_id = o.item_id
WHERE 2 * peers_selling >= peers
