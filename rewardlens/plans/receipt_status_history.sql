-- Distinct changes of known receipts numbered in time order with the status they replaced.
WITH changes AS (
    SELECT DISTINCT change_id, receiptId, rewardsReceiptStatus, modifyDate
    FROM receipt_changes c
    WHERE EXISTS (SELECT 1 FROM receipt_docs r WHERE r._id = c.receiptId)
), ordered AS (
    SELECT receiptId AS receipt_id, change_id,
           CAST(row_number() OVER (PARTITION BY receiptId ORDER BY modifyDate, change_id) AS INTEGER) AS seq,
           rewardsReceiptStatus AS status,
           make_timestamp(modifyDate * 1000) AS modified_datetime,
           lag(rewardsReceiptStatus) OVER (PARTITION BY receiptId ORDER BY modifyDate, change_id) AS previous_status
    FROM changes
)
SELECT *, (previous_status IS NULL OR previous_status <> status) AS status_changed FROM ordered
