-- Violations of the model's declared keys and relationships.
WITH items AS (
    SELECT j.value ->> 'brandCode' AS brand_code, j.value ->> 'barcode' AS barcode
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
), code_counts AS (
    SELECT brandCode, count(*) AS n FROM brand_docs WHERE brandCode IS NOT NULL GROUP BY brandCode
), barcode_counts AS (
    SELECT barcode, count(*) AS n FROM brand_docs WHERE barcode IS NOT NULL GROUP BY barcode
)
SELECT 'brand_id_null' AS constraint_name, count(*) FILTER (WHERE _id IS NULL) AS violations FROM brand_docs
UNION ALL SELECT 'user_id_null', count(*) FILTER (WHERE _id IS NULL) FROM user_docs
UNION ALL SELECT 'receipt_id_null', count(*) FILTER (WHERE _id IS NULL) FROM receipt_docs
UNION ALL SELECT 'brand_id_duplicate', (SELECT count(*) FROM (SELECT _id FROM brand_docs WHERE _id IS NOT NULL GROUP BY _id HAVING count(*) > 1))
UNION ALL SELECT 'user_id_duplicate', (SELECT count(*) FROM (SELECT _id FROM user_docs WHERE _id IS NOT NULL GROUP BY _id HAVING count(*) > 1))
UNION ALL SELECT 'receipt_id_duplicate', (SELECT count(*) FROM (SELECT _id FROM receipt_docs WHERE _id IS NOT NULL GROUP BY _id HAVING count(*) > 1))
UNION ALL SELECT 'receipt_user_orphan', (SELECT count(*) FROM receipt_docs r WHERE NOT EXISTS (SELECT 1 FROM user_docs u WHERE u._id = r.userId))
UNION ALL SELECT 'item_brand_code_orphan', (SELECT count(*) FROM items i WHERE i.brand_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_counts c WHERE c.brandCode = i.brand_code))
UNION ALL SELECT 'item_brand_code_ambiguous', (SELECT count(*) FROM items i JOIN code_counts c ON c.brandCode = i.brand_code WHERE c.n >= 2)
UNION ALL SELECT 'item_barcode_ambiguous', (SELECT count(*) FROM items i JOIN barcode_counts c ON c.barcode = i.barcode WHERE c.n >= 2)
UNION ALL SELECT 'receipt_without_items', (SELECT count(*) FROM receipt_docs WHERE rewardsReceiptItemList IS NULL OR json_array_length(rewardsReceiptItemList) = 0)
