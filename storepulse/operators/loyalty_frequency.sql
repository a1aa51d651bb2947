-- Monthly tickets per active loyalty customer with growth measures (DuckDB dialect).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_tickets
),
lt AS (
    SELECT customer_id, total_amount,
           CAST(date_trunc('month', CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month
    FROM ranked
    WHERE rn = 1 AND status = 'COMPLETED' AND lower(loyalty_card) = 'true'
      AND customer_id IS NOT NULL AND customer_id <> ''
),
m AS (
    SELECT month, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS tickets,
           CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT customer_id) AS frequency
    FROM lt GROUP BY month
)
SELECT a.month, CAST(a.customers AS BIGINT) AS customers, CAST(a.tickets AS BIGINT) AS tickets, a.frequency,
       a.frequency / p.frequency - 1 AS mom_growth,
       a.frequency / (SELECT AVG(b.frequency) FROM m b WHERE b.month >= CAST(a.month - INTERVAL 3 MONTH AS DATE) AND b.month < a.month) - 1 AS vs_3m,
       a.frequency / p.frequency - 1 >= 0.02 AS meets_target
FROM m a LEFT JOIN m p ON p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
