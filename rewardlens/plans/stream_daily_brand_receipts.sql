-- Distinct receipts per scan day and non-NULL item brand code.
WITH items AS (
    SELECT CAST(make_timestamp(r.dateScanned * 1000) AS DATE) AS scan_date, r._id AS receipt_id,
           j.value ->> 'brandCode' AS brand_code
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
)
SELECT scan_date, brand_code, CAST(count(DISTINCT receipt_id) AS BIGINT) AS receipts
FROM items WHERE brand_code IS NOT NULL GROUP BY scan_date, brand_code
