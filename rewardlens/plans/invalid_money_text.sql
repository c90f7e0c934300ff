-- Money and points text on receipts and items that is not a number.
WITH receipt_values AS (
    SELECT _id AS receipt_id, CAST(NULL AS INTEGER) AS item_position, 'pointsEarned' AS field, pointsEarned AS text FROM receipt_docs
    UNION ALL
    SELECT _id, CAST(NULL AS INTEGER), 'totalSpent', totalSpent FROM receipt_docs
), item_values AS (
    SELECT r._id AS receipt_id, CAST(j.key AS INTEGER) + 1 AS item_position, f.field, j.value ->> f.field AS text
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j,
         (VALUES ('finalPrice'), ('itemPrice'), ('targetPrice'), ('discountedItemPrice'), ('priceAfterCoupon'),
                 ('originalFinalPrice'), ('userFlaggedPrice'), ('pointsEarned'), ('originalMetaBriteItemPrice')) f(field)
), all_values AS (
    SELECT * FROM receipt_values UNION ALL SELECT * FROM item_values
)
SELECT receipt_id, item_position, field, text
FROM all_values
WHERE text IS NOT NULL
  AND TRY_CAST(nullif(regexp_extract(text, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) IS NULL
