-- Campaign rows with conflicting variants or unusable dates (DuckDB dialect).
SELECT promo_name, store_id, 'BOTH_VARIANTS' AS issue, CAST(COUNT(*) AS BIGINT) AS rows
FROM promo_assignments WHERE variant IN ('CONTROL', 'TREATMENT')
GROUP BY promo_name, store_id HAVING COUNT(DISTINCT variant) = 2
UNION ALL
SELECT promo_name, store_id, 'UNKNOWN_VARIANT', COUNT(*) FROM promo_assignments
WHERE variant IS NULL OR variant NOT IN ('CONTROL', 'TREATMENT') GROUP BY promo_name, store_id
UNION ALL
SELECT promo_name, store_id, 'MISSING_DATES', COUNT(*) FROM promo_assignments
WHERE start_date IS NULL OR end_date IS NULL GROUP BY promo_name, store_id
UNION ALL
SELECT promo_name, store_id, 'END_BEFORE_START', COUNT(*) FROM promo_assignments
WHERE end_date < start_date GROUP BY promo_name, store_id
