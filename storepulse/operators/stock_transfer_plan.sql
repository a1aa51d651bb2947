-- Transfers within a region: the n-th spare unit of an item goes to the n-th needed one.
WITH t AS (
  SELECT *, CAST(timezone('UTC', transaction_ts) AS DATE) AS day FROM pos_tickets
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) = 1
), l AS (
  SELECT * FROM pos_ticket_lines
  QUALIFY row_number() OVER (PARTITION BY transaction_item_id ORDER BY ingestion_ts DESC) = 1
), sold AS (
  SELECT store_id, item_id, day, quantity FROM l JOIN t USING (transaction_id)
  WHERE status = 'COMPLETED' AND store_id IN (SELECT store_id FROM shops) AND item_id IN (SELECT item_id FROM product_catalog)
), demand AS (
  SELECT store_id, item_id, greatest(sum(quantity), 0) AS wanted FROM sold WHERE day > (SELECT max(day) FROM sold) - 28 GROUP BY ALL
), stock AS (
  SELECT store_id, item_id, greatest(on_hand, 0) AS stock FROM inventory_snapshots
  WHERE on_hand IS NOT NULL AND snapshot_date <= (SELECT max(day) FROM sold)
  QUALIFY row_number() OVER (PARTITION BY store_id, item_id ORDER BY snapshot_date DESC) = 1
), pairs AS (
  SELECT region, item_id, store_id, stock, coalesce(wanted, 0) AS wanted
  FROM stock JOIN shops USING (store_id) LEFT JOIN demand USING (store_id, item_id) WHERE item_id IN (SELECT item_id FROM product_catalog)
), sides AS (
  SELECT region, item_id, store_id, stock > 0 AS gives, abs(stock - wanted) AS n FROM pairs WHERE stock > wanted OR (stock = 0 AND wanted > 0)
), places AS (
  SELECT *, sum(n) OVER (PARTITION BY region, item_id, gives ORDER BY n DESC, store_id ROWS UNBOUNDED PRECEDING) AS until FROM sides
)
SELECT g.region, g.item_id, g.store_id AS from_store, k.store_id AS to_store,
       CAST(least(g.until, k.until) - greatest(g.until - g.n, k.until - k.n) AS BIGINT) AS units
FROM places g JOIN places k ON g.region = k.region AND g.item_id = k.item_id AND g.gives AND NOT k.gives
WHERE least(g.until, k.until) > greatest(g.until - g.n, k.until - k.n)
