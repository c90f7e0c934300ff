-- The typed 14-column receipt table.
SELECT _id AS receipt_id,
       bonusPointsEarned AS bonus_points_earned,
       bonusPointsEarnedReason AS bonus_points_earned_reason,
       make_timestamp(createDate * 1000) AS created_datetime,
       make_timestamp(dateScanned * 1000) AS scanned_datetime,
       make_timestamp(finishedDate * 1000) AS finished_datetime,
       make_timestamp(modifyDate * 1000) AS modified_datetime,
       make_timestamp(pointsAwardedDate * 1000) AS points_awarded_datetime,
       TRY_CAST(nullif(regexp_extract(pointsEarned, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS points_earned,
       make_timestamp(purchaseDate * 1000) AS purchased_datetime,
       purchasedItemCount AS purchased_item_count,
       rewardsReceiptStatus AS rewards_receipt_status,
       TRY_CAST(nullif(regexp_extract(totalSpent, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS total_spent,
       userId AS user_id
FROM receipt_docs
