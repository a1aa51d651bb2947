-- Share of loyalty tickets without a customer id per month (DuckDB dialect).
WITH rt AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_tickets
),
rl AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_item_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_ticket_lines
),
kt AS (
    SELECT *, CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS d FROM rt WHERE rn = 1 AND status = 'COMPLETED'
)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS loyalty_tickets,
       CAST(COUNT(CASE WHEN customer_id IS NULL OR customer_id = '' THEN 1 END) AS BIGINT) AS without_customer,
       CAST(COUNT(CASE WHEN customer_id IS NULL OR customer_id = '' THEN 1 END) AS DOUBLE) / COUNT(*) AS share
FROM kt WHERE lower(loyalty_card) = 'true' GROUP BY 1
