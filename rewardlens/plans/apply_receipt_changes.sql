-- Receipts with their newest change applied when it is newer than the document.
WITH changes AS (
    SELECT DISTINCT change_id, receiptId, rewardsReceiptStatus, pointsEarned, finishedDate, modifyDate
    FROM receipt_changes
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY receiptId ORDER BY modifyDate DESC, change_id DESC) AS rn,
           count(*) OVER (PARTITION BY receiptId) AS n
    FROM changes
), latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT r._id AS receipt_id,
       CASE WHEN l.modifyDate > r.modifyDate THEN l.rewardsReceiptStatus ELSE r.rewardsReceiptStatus END AS rewards_receipt_status,
       TRY_CAST(nullif(regexp_extract(CASE WHEN l.modifyDate > r.modifyDate THEN l.pointsEarned ELSE r.pointsEarned END,
                                      '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS points_earned,
       make_timestamp((CASE WHEN l.modifyDate > r.modifyDate THEN l.finishedDate ELSE r.finishedDate END) * 1000) AS finished_datetime,
       make_timestamp((CASE WHEN l.modifyDate > r.modifyDate THEN l.modifyDate ELSE r.modifyDate END) * 1000) AS modified_datetime,
       CAST(coalesce(l.n, 0) AS BIGINT) AS changes
FROM receipt_docs r LEFT JOIN latest l ON l.receiptId = r._id
