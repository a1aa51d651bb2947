-- Natural keys arriving more than once (DuckDB dialect).
SELECT 'TICKET' AS entity, transaction_id AS natural_key, CAST(COUNT(*) AS BIGINT) AS copies,
       CAST(COUNT(DISTINCT (transaction_ts, store_id, customer_id, loyalty_card, status, total_amount, payment_method)) AS BIGINT) AS versions,
       COUNT(DISTINCT (transaction_ts, store_id, customer_id, loyalty_card, status, total_amount, payment_method)) > 1 AS changed
FROM pos_tickets GROUP BY transaction_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'LINE', transaction_item_id, CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(DISTINCT (transaction_id, item_id, quantity, unit_price, was_on_promo)) AS BIGINT),
       COUNT(DISTINCT (transaction_id, item_id, quantity, unit_price, was_on_promo)) > 1
FROM pos_ticket_lines GROUP BY transaction_item_id HAVING COUNT(*) > 1
