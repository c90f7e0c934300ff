-- Items with a NULL barcode or the not-found barcode 4011, with dense item ids.
WITH items AS (
    SELECT r._id AS receipt_id, CAST(j.key AS INTEGER) AS pos,
           j.value ->> 'barcode' AS barcode, j.value ->> 'description' AS description,
           j.value ->> 'brandCode' AS brand_code,
           CASE WHEN regexp_extract(j.value ->> 'finalPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) <> ''
                THEN TRY_CAST(regexp_extract(j.value ->> 'finalPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(18,2))
           END AS final_price
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
), numbered AS (
    SELECT CAST(row_number() OVER (ORDER BY receipt_id, pos) AS BIGINT) AS receipt_item_id, *
    FROM items
)
SELECT receipt_item_id, receipt_id, barcode, description, brand_code, final_price
FROM numbered WHERE barcode IS NULL OR barcode = '4011'
