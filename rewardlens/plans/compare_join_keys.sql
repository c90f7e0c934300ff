-- Candidate item-to-brand keys: matched items, pairs and match percent.
WITH items AS (
    SELECT r._id AS receipt_id, CAST(j.key AS INTEGER) AS pos,
           j.value ->> 'brandCode' AS brand_code, j.value ->> 'barcode' AS barcode,
           j.value ->> 'userFlaggedBarcode' AS flagged
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
), total AS (SELECT count(*) AS n FROM items),
code_pairs AS (SELECT i.receipt_id, i.pos FROM items i JOIN brand_docs b ON b.brandCode = i.brand_code),
barcode_pairs AS (SELECT i.receipt_id, i.pos FROM items i JOIN brand_docs b ON b.barcode = i.barcode),
flagged_pairs AS (SELECT i.receipt_id, i.pos FROM items i JOIN brand_docs b ON b.barcode = i.flagged),
summary AS (
    SELECT 'brand_code' AS candidate, (SELECT count(DISTINCT (receipt_id, pos)) FROM code_pairs) AS matched_items,
           (SELECT count(*) FROM code_pairs) AS pairs
    UNION ALL
    SELECT 'barcode', (SELECT count(DISTINCT (receipt_id, pos)) FROM barcode_pairs), (SELECT count(*) FROM barcode_pairs)
    UNION ALL
    SELECT 'user_flagged_barcode', (SELECT count(DISTINCT (receipt_id, pos)) FROM flagged_pairs), (SELECT count(*) FROM flagged_pairs)
)
SELECT candidate, CAST(matched_items AS BIGINT) AS matched_items, CAST(pairs AS BIGINT) AS pairs,
       CAST(matched_items AS DOUBLE) * 100.0 / NULLIF((SELECT n FROM total), 0) AS matched_percent
FROM summary
