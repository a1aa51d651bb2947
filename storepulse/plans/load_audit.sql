-- Per daily ticket batch: read, inserted, updated, unchanged, duplicated, rejected (DuckDB dialect).
WITH rows_ AS (
    SELECT t.*, CAST(t.ingestion_ts AT TIME ZONE 'UTC' AS DATE) AS ingestion_date,
           t.store_id IN (SELECT store_id FROM shops) AS known
    FROM pos_tickets t
),
counts AS (
    SELECT ingestion_date, COUNT(*) AS read, COUNT(CASE WHEN NOT known THEN 1 END) AS rejected,
           COUNT(CASE WHEN known THEN 1 END) - COUNT(DISTINCT CASE WHEN known THEN transaction_id END) AS duplicated
    FROM rows_ GROUP BY ingestion_date
),
offers AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id, ingestion_date ORDER BY ingestion_ts DESC) AS rn
        FROM rows_ WHERE known
    ) WHERE rn = 1
),
seq AS (
    SELECT ingestion_date,
           LAG((transaction_ts, store_id, NULLIF(customer_id, ''), COALESCE(lower(loyalty_card) = 'true', FALSE), status, total_amount, payment_method))
             OVER (PARTITION BY transaction_id ORDER BY ingestion_date) AS prev,
           (transaction_ts, store_id, NULLIF(customer_id, ''), COALESCE(lower(loyalty_card) = 'true', FALSE), status, total_amount, payment_method) AS cur
    FROM offers
),
outcome AS (
    SELECT ingestion_date,
           COUNT(CASE WHEN prev IS NULL THEN 1 END) AS inserted,
           COUNT(CASE WHEN prev IS NOT NULL AND prev IS DISTINCT FROM cur THEN 1 END) AS updated,
           COUNT(CASE WHEN prev IS NOT NULL AND prev IS NOT DISTINCT FROM cur THEN 1 END) AS unchanged
    FROM seq GROUP BY ingestion_date
)
SELECT c.ingestion_date, CAST(c.read AS BIGINT) AS read, CAST(COALESCE(o.inserted, 0) AS BIGINT) AS inserted,
       CAST(COALESCE(o.updated, 0) AS BIGINT) AS updated, CAST(COALESCE(o.unchanged, 0) AS BIGINT) AS unchanged,
       CAST(c.duplicated AS BIGINT) AS duplicated, CAST(c.rejected AS BIGINT) AS rejected
FROM counts c LEFT JOIN outcome o USING (ingestion_date)
