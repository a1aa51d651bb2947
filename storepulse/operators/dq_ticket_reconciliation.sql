-- Completed tickets whose total differs from their lines (DuckDB dialect).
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
lt AS (SELECT transaction_id, SUM(quantity * unit_price) AS s, COUNT(*) AS n FROM rl WHERE rn = 1 GROUP BY transaction_id)
SELECT kt.transaction_id, kt.total_amount, CAST(COALESCE(lt.s, 0) AS DECIMAL(38,2)) AS lines_total,
       CAST(COALESCE(lt.n, 0) AS BIGINT) AS line_count, CAST(kt.total_amount - COALESCE(lt.s, 0) AS DECIMAL(38,2)) AS diff
FROM kt LEFT JOIN lt USING (transaction_id)
WHERE abs(kt.total_amount - COALESCE(lt.s, 0)) > 0.01
