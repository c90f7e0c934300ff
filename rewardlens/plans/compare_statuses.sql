-- Greater of FINISHED and REJECTED by mean spend, mean items and total items.
WITH r AS (
    SELECT rewardsReceiptStatus AS status, purchasedItemCount AS items,
           CASE WHEN regexp_extract(totalSpent, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) <> ''
                THEN TRY_CAST(regexp_extract(totalSpent, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(18,2))
           END AS spent
    FROM receipt_docs
), per AS (
    SELECT status,
           CAST(sum(spent) AS DOUBLE) / NULLIF(count(spent), 0) AS mean_spend,
           CAST(sum(items) AS DOUBLE) / NULLIF(count(items), 0) AS mean_items,
           CAST(sum(items) AS DOUBLE) AS total_items
    FROM r GROUP BY status
), a AS (SELECT * FROM per WHERE status = 'FINISHED'),
b AS (SELECT * FROM per WHERE status = 'REJECTED'),
metrics AS (
    SELECT 'mean_spend' AS metric, (SELECT mean_spend FROM a) AS value_a, (SELECT mean_spend FROM b) AS value_b
    UNION ALL
    SELECT 'mean_items', (SELECT mean_items FROM a), (SELECT mean_items FROM b)
    UNION ALL
    SELECT 'total_items', (SELECT total_items FROM a), (SELECT total_items FROM b)
)
SELECT metric, value_a, value_b,
       CASE WHEN value_a > value_b THEN 'FINISHED' WHEN value_b > value_a THEN 'REJECTED' END AS winner
FROM metrics
