-- Rank of each non-NULL item brand code by distinct receipts within its scan month.
WITH items AS (
    SELECT CAST(date_trunc('month', make_timestamp(r.dateScanned * 1000)) AS DATE) AS month,
           r._id AS receipt_id, j.value ->> 'brandCode' AS brand_code
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
), counts AS (
    SELECT month, brand_code, CAST(count(DISTINCT receipt_id) AS BIGINT) AS receipts
    FROM items WHERE brand_code IS NOT NULL GROUP BY month, brand_code
)
SELECT month, brand_code, receipts,
       CAST(rank() OVER (PARTITION BY month ORDER BY receipts DESC) AS INTEGER) AS rank
FROM counts
