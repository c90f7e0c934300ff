-- One clean, typed row per distinct change id.
SELECT DISTINCT change_id, receiptId AS receipt_id, rewardsReceiptStatus AS status,
       TRY_CAST(nullif(regexp_extract(pointsEarned, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS points_earned,
       make_timestamp(finishedDate * 1000) AS finished_datetime,
       make_timestamp(modifyDate * 1000) AS modified_datetime,
       ingested_at
FROM receipt_changes
