-- Completed tickets above the 99.9th percentile of ticket totals (DuckDB dialect).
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
),
p AS (SELECT quantile_cont(CAST(total_amount AS DOUBLE), 0.999) AS p999 FROM kt)
SELECT transaction_id, store_id, total_amount, p.p999 FROM kt CROSS JOIN p WHERE total_amount > p.p999
