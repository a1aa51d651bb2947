-- Typed, normalised, deduplicated ticket staging without unknown stores (DuckDB dialect).
WITH acc AS (
    SELECT t.* FROM pos_tickets t WHERE t.store_id IN (SELECT store_id FROM shops)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn FROM acc
)
SELECT transaction_id, transaction_ts, CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS sale_date, store_id,
       NULLIF(customer_id, '') AS customer_id, COALESCE(lower(loyalty_card) = 'true', FALSE) AS loyalty,
       status, total_amount, payment_method, ingestion_ts, CAST(ingestion_ts AT TIME ZONE 'UTC' AS DATE) AS ingestion_date
FROM ranked WHERE rn = 1
