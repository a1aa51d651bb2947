-- Store master and sales sanity (DuckDB dialect).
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
SELECT store_id, 'SIZE_INVALID' AS rule, CAST(1 AS BIGINT) AS n FROM shops WHERE size_sqm IS NULL OR size_sqm <= 0
UNION ALL SELECT store_id, 'OPENING_UNKNOWN', 1 FROM shops WHERE opening_date IS NULL
UNION ALL SELECT kt.store_id, 'SALE_BEFORE_OPENING', COUNT(*) FROM kt JOIN shops s ON s.store_id = kt.store_id
          WHERE kt.d < s.opening_date GROUP BY kt.store_id
UNION ALL SELECT store_id, 'NEGATIVE_DAILY_GMV', COUNT(*) FROM
          (SELECT store_id, d FROM kt GROUP BY store_id, d HAVING SUM(total_amount) < 0) GROUP BY store_id
