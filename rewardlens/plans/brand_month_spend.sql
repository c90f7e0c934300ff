-- Receipts, item lines and summed parsed final prices per scan month and item brand code.
WITH items AS (
    SELECT r._id AS receipt_id,
           CAST(date_trunc('month', make_timestamp(r.dateScanned * 1000)) AS DATE) AS scan_month,
           j.value ->> 'brandCode' AS brand_code,
           CASE WHEN regexp_extract(j.value ->> 'finalPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) <> ''
                THEN TRY_CAST(regexp_extract(j.value ->> 'finalPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(28,10))
           END AS price
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
)
SELECT scan_month, brand_code, CAST(count(DISTINCT receipt_id) AS BIGINT) AS receipts,
       CAST(count(*) AS BIGINT) AS items, CAST(round(sum(price), 2) AS DECIMAL(38,2)) AS spend
FROM items
WHERE brand_code IS NOT NULL
GROUP BY scan_month, brand_code
