-- The brand that each item matches best, by brand code, then barcode, then user-flagged barcode, then the least id.
WITH items AS (
    SELECT CAST(row_number() OVER (ORDER BY r._id, CAST(j.key AS INTEGER)) AS BIGINT) AS receipt_item_id, r._id AS receipt_id,
           j.value ->> 'brandCode' AS code, nullif(j.value ->> 'barcode', '4011') AS barcode,
           nullif(j.value ->> 'userFlaggedBarcode', '4011') AS flagged
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
), pairs AS (
    SELECT receipt_item_id, receipt_id, b._id AS brand_id, coalesce(b.brandCode = code, false) AS on_code,
           coalesce(b.barcode = i.barcode, false) AS on_barcode, coalesce(b.barcode = flagged, false) AS on_flagged
    FROM items i JOIN brand_docs b ON b.brandCode = code OR b.barcode = i.barcode OR b.barcode = flagged
)
SELECT receipt_item_id, receipt_id, brand_id,
       CASE WHEN on_code THEN 'brand_code' WHEN on_barcode THEN 'barcode' ELSE 'user_flagged_barcode' END AS matched_on,
       CAST(count(*) OVER (PARTITION BY receipt_item_id) AS BIGINT) AS candidates
FROM pairs
QUALIFY row_number() OVER (PARTITION BY receipt_item_id ORDER BY on_code DESC, on_barcode DESC, on_flagged DESC, brand_id) = 1
