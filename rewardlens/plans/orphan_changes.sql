-- Distinct changes naming a receipt id missing from the receipt export.
SELECT DISTINCT change_id, receiptId AS receipt_id, rewardsReceiptStatus AS status, ingested_at
FROM receipt_changes c
WHERE NOT EXISTS (SELECT 1 FROM receipt_docs r WHERE r._id = c.receiptId)
