-- Core ticket table after applying every daily batch in order (DuckDB dialect).
WITH acc AS (
    SELECT transaction_id, transaction_ts, CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS sale_date, store_id,
           NULLIF(customer_id, '') AS customer_id, COALESCE(lower(loyalty_card) = 'true', FALSE) AS loyalty,
           status, total_amount, payment_method, ingestion_ts, CAST(ingestion_ts AT TIME ZONE 'UTC' AS DATE) AS ingestion_date
    FROM pos_tickets WHERE store_id IN (SELECT store_id FROM shops)
),
offers AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id, ingestion_date ORDER BY ingestion_ts DESC) AS rn FROM acc
    ) WHERE rn = 1
),
seq AS (
    SELECT *, LAG((transaction_ts, sale_date, store_id, customer_id, loyalty, status, total_amount, payment_method))
                OVER (PARTITION BY transaction_id ORDER BY ingestion_date) AS prev
    FROM offers
),
versions AS (
    SELECT transaction_id,
           CAST(COUNT(CASE WHEN prev IS NULL OR prev IS DISTINCT FROM (transaction_ts, sale_date, store_id, customer_id, loyalty, status, total_amount, payment_method) THEN 1 END) AS INTEGER) AS version
    FROM seq GROUP BY transaction_id
),
firsts AS (SELECT transaction_id, MIN(ingestion_ts) AS first_ingestion_ts FROM acc GROUP BY transaction_id),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS r FROM acc) WHERE r = 1
)
SELECT l.transaction_id, l.transaction_ts, l.sale_date, l.store_id, l.customer_id, l.loyalty, l.status, l.total_amount,
       l.payment_method, l.ingestion_ts, f.first_ingestion_ts, v.version
FROM latest l JOIN firsts f USING (transaction_id) JOIN versions v USING (transaction_id)
