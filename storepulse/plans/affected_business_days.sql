-- Business days touched by each ingestion batch (DuckDB dialect).
WITH ticket_rows AS (
    SELECT CAST(ingestion_ts AT TIME ZONE 'UTC' AS DATE) AS ingestion_date,
           CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS sale_date
    FROM pos_tickets
),
ticket_days AS (
    SELECT DISTINCT transaction_id, CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS sale_date FROM pos_tickets
),
line_rows AS (
    SELECT CAST(l.ingestion_ts AT TIME ZONE 'UTC' AS DATE) AS ingestion_date, d.sale_date
    FROM pos_ticket_lines l JOIN ticket_days d USING (transaction_id)
)
SELECT ingestion_date, sale_date, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT * FROM ticket_rows UNION ALL SELECT * FROM line_rows)
GROUP BY 1, 2
