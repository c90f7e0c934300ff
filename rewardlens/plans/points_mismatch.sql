-- Receipts whose parsed points earned differ from the sum of their parsed item points earned.
WITH items AS (
    SELECT r._id AS receipt_id,
           CASE WHEN regexp_extract(j.value ->> 'pointsEarned', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) <> ''
                THEN TRY_CAST(regexp_extract(j.value ->> 'pointsEarned', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(18,2))
           END AS points
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
), per_receipt AS (
    SELECT receipt_id, CAST(sum(points) AS DECIMAL(38,2)) AS item_points,
           CAST(count(points) AS BIGINT) AS pointed_items,
           CAST(count(*) - count(points) AS BIGINT) AS unpointed_items
    FROM items GROUP BY receipt_id
    HAVING count(points) > 0
), receipts AS (
    SELECT _id AS receipt_id, rewardsReceiptStatus AS rewards_receipt_status,
           CASE WHEN regexp_extract(pointsEarned, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) <> ''
                THEN TRY_CAST(regexp_extract(pointsEarned, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(18,2))
           END AS points_earned
    FROM receipt_docs
)
SELECT r.receipt_id, r.rewards_receipt_status, r.points_earned, p.item_points, p.pointed_items,
       p.unpointed_items, CAST(r.points_earned - p.item_points AS DECIMAL(38,2)) AS difference
FROM receipts r JOIN per_receipt p ON p.receipt_id = r.receipt_id
WHERE r.points_earned IS NOT NULL AND r.points_earned <> p.item_points
