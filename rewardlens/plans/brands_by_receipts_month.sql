-- Distinct receipts per item brand code in the closed February window.
WITH items AS (
    SELECT r._id AS receipt_id, j.value ->> 'brandCode' AS brand_code
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
    WHERE make_timestamp(r.dateScanned * 1000)
          BETWEEN TIMESTAMP '2021-02-01 00:00:00' AND TIMESTAMP '2021-02-28 00:00:00'
)
SELECT brand_code, CAST(count(DISTINCT receipt_id) AS BIGINT) AS receipts
FROM items
GROUP BY brand_code
ORDER BY receipts DESC, brand_code ASC NULLS LAST
