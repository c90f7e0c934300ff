-- Item brand codes no brand carries, with item and receipt counts.
WITH items AS (
    SELECT r._id AS receipt_id, j.value ->> 'brandCode' AS brand_code
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
)
SELECT brand_code, CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT receipt_id) AS BIGINT) AS receipts
FROM items
WHERE brand_code IS NOT NULL
  AND brand_code NOT IN (SELECT brandCode FROM brand_docs WHERE brandCode IS NOT NULL)
GROUP BY brand_code
