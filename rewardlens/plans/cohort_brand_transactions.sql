-- Distinct receipts per item brand code among cohort users (created on or after 2020-09-01).
WITH cohort AS (
    SELECT DISTINCT _id FROM user_docs
    WHERE make_timestamp(createdDate * 1000) >= TIMESTAMP '2020-09-01 00:00:00'
), items AS (
    SELECT r._id AS receipt_id, r.userId AS user_id, j.value ->> 'brandCode' AS brand_code
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
)
SELECT brand_code, CAST(count(DISTINCT receipt_id) AS BIGINT) AS receipts
FROM items WHERE user_id IN (SELECT _id FROM cohort)
GROUP BY brand_code
ORDER BY receipts DESC
