-- Receipts whose stated item count differs from the summed item quantities.
WITH items AS (
    SELECT r._id AS receipt_id, CAST(j.value ->> 'quantityPurchased' AS BIGINT) AS qty
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
), per_receipt AS (
    SELECT receipt_id, CAST(coalesce(sum(qty), 0) AS BIGINT) AS quantity_sum, CAST(count(*) AS BIGINT) AS item_rows
    FROM items GROUP BY receipt_id
)
SELECT r._id AS receipt_id, r.rewardsReceiptStatus AS rewards_receipt_status,
       r.purchasedItemCount AS purchased_item_count, p.quantity_sum, p.item_rows,
       r.purchasedItemCount - p.quantity_sum AS difference
FROM receipt_docs r JOIN per_receipt p ON p.receipt_id = r._id
WHERE r.purchasedItemCount IS NOT NULL AND r.purchasedItemCount <> p.quantity_sum
