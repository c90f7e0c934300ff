-- Receipts whose parsed total spend differs from the sum of their parsed item final prices.
WITH items AS (
    SELECT r._id AS receipt_id,
           CASE WHEN regexp_extract(j.value ->> 'finalPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) <> ''
                THEN TRY_CAST(regexp_extract(j.value ->> 'finalPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(18,2))
           END AS price
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
), per_receipt AS (
    SELECT receipt_id, CAST(sum(price) AS DECIMAL(38,2)) AS item_spend,
           CAST(count(price) AS BIGINT) AS priced_items,
           CAST(count(*) - count(price) AS BIGINT) AS unpriced_items
    FROM items GROUP BY receipt_id
    HAVING count(price) > 0
), receipts AS (
    SELECT _id AS receipt_id, rewardsReceiptStatus AS rewards_receipt_status,
           CASE WHEN regexp_extract(totalSpent, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) <> ''
                THEN TRY_CAST(regexp_extract(totalSpent, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(18,2))
           END AS total_spent
    FROM receipt_docs
)
SELECT r.receipt_id, r.rewards_receipt_status, r.total_spent, p.item_spend, p.priced_items,
       p.unpriced_items, CAST(r.total_spent - p.item_spend AS DECIMAL(38,2)) AS difference
FROM receipts r JOIN per_receipt p ON p.receipt_id = r.receipt_id
WHERE r.total_spent IS NOT NULL AND r.total_spent <> p.item_spend
