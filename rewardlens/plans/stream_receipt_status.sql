-- Current status per receipt id from its latest distinct change.
WITH changes AS (
    SELECT DISTINCT change_id, receiptId, rewardsReceiptStatus, pointsEarned, modifyDate FROM receipt_changes
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY receiptId ORDER BY modifyDate DESC, change_id DESC) AS rn FROM changes
)
SELECT receiptId AS receipt_id, rewardsReceiptStatus AS rewards_receipt_status,
       TRY_CAST(nullif(regexp_extract(pointsEarned, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS points_earned,
       make_timestamp(modifyDate * 1000) AS modified_datetime,
       change_id AS last_change_id
FROM ranked WHERE rn = 1
