-- Top five item brand codes by distinct receipts in the closed January window.
WITH items AS (
    SELECT r._id AS receipt_id, j.value ->> 'brandCode' AS brand_code
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
    WHERE make_timestamp(r.dateScanned * 1000)
          BETWEEN TIMESTAMP '2021-01-01 00:00:00' AND TIMESTAMP '2021-01-31 00:00:00'
), counts AS (
    SELECT brand_code, CAST(count(DISTINCT receipt_id) AS BIGINT) AS receipts
    FROM items GROUP BY brand_code
)
SELECT CAST(row_number() OVER (ORDER BY receipts DESC, brand_code ASC NULLS LAST) AS INTEGER) AS position,
       brand_code, receipts
FROM counts
ORDER BY position
LIMIT 5
