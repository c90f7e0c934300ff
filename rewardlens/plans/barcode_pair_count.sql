-- Item and brand pairs where the brand barcode equals the item barcode or user-flagged barcode.
WITH items AS (
    SELECT r._id AS receipt_id, CAST(j.key AS INTEGER) AS pos,
           j.value ->> 'barcode' AS barcode, j.value ->> 'userFlaggedBarcode' AS flagged
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
)
SELECT CAST(count(*) AS BIGINT) AS n
FROM items i JOIN brand_docs b ON b.barcode = i.barcode OR b.barcode = i.flagged
