-- Store-day mart as closed at D+1 03:00 for days D and D-1 (DuckDB dialect).
WITH arrived AS (
    SELECT *, CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS sale_date FROM pos_tickets
    WHERE (ingestion_ts AT TIME ZONE 'UTC') < CAST(CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) + 2 AS TIMESTAMP) + INTERVAL 3 HOUR
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn FROM arrived
)
SELECT r.store_id, r.sale_date, SUM(r.total_amount) AS gmv, CAST(COUNT(*) AS BIGINT) AS tickets,
       CAST(SUM(r.total_amount) AS DOUBLE) / COUNT(*) AS avg_ticket
FROM ranked r JOIN shops s ON s.store_id = r.store_id
WHERE r.rn = 1 AND r.status = 'COMPLETED'
GROUP BY 1, 2
