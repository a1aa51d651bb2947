-- Store-day reconciliation of raw against curated GMV with causes (DuckDB dialect).
WITH rt AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_ts DESC) AS rn
    FROM pos_tickets
),
raw AS (
    SELECT rt.*, CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS sale_date, rt.store_id IN (SELECT store_id FROM shops) AS known
    FROM rt WHERE upper(trim(status)) = 'COMPLETED'
),
r AS (
    SELECT store_id, sale_date, SUM(total_amount) AS raw_gmv,
           COALESCE(SUM(CASE WHEN rn > 1 THEN total_amount END), 0) AS duplicate_gmv,
           COALESCE(SUM(CASE WHEN rn = 1 AND status <> 'COMPLETED' THEN total_amount END), 0) AS status_gmv,
           COALESCE(SUM(CASE WHEN rn = 1 AND status = 'COMPLETED' AND NOT known THEN total_amount END), 0) AS store_gmv
    FROM raw GROUP BY 1, 2
),
c AS (
    SELECT rt.store_id, CAST(rt.transaction_ts AT TIME ZONE 'UTC' AS DATE) AS sale_date, SUM(rt.total_amount) AS curated_gmv
    FROM rt JOIN shops s ON s.store_id = rt.store_id WHERE rt.rn = 1 AND rt.status = 'COMPLETED' GROUP BY 1, 2
),
j AS (
    SELECT COALESCE(r.store_id, c.store_id) AS store_id, COALESCE(r.sale_date, c.sale_date) AS sale_date,
           CAST(COALESCE(r.raw_gmv, 0) AS DECIMAL(38,2)) AS raw_gmv, CAST(COALESCE(c.curated_gmv, 0) AS DECIMAL(38,2)) AS curated_gmv,
           CAST(COALESCE(r.duplicate_gmv, 0) AS DECIMAL(38,2)) AS duplicate_gmv, CAST(COALESCE(r.status_gmv, 0) AS DECIMAL(38,2)) AS status_gmv,
           CAST(COALESCE(r.store_gmv, 0) AS DECIMAL(38,2)) AS store_gmv
    FROM r FULL OUTER JOIN c ON r.store_id = c.store_id AND r.sale_date = c.sale_date
)
SELECT store_id, sale_date, raw_gmv, curated_gmv, CAST(raw_gmv - curated_gmv AS DECIMAL(38,2)) AS diff, duplicate_gmv, status_gmv, store_gmv,
       CASE WHEN duplicate_gmv = 0 AND status_gmv = 0 AND store_gmv = 0 THEN 'LATE_UPDATE'
            WHEN abs(duplicate_gmv) >= abs(status_gmv) AND abs(duplicate_gmv) >= abs(store_gmv) THEN 'DUPLICATE'
            WHEN abs(status_gmv) >= abs(store_gmv) THEN 'STATUS_FILTER'
            ELSE 'MISSING_STORE' END AS cause
FROM j WHERE raw_gmv <> curated_gmv
