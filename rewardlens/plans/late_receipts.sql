-- Receipts scanned more than 30 whole days (of 86,400,000 ms) after their purchase time.
SELECT _id AS receipt_id, userId AS user_id, rewardsReceiptStatus AS rewards_receipt_status,
       make_timestamp(purchaseDate * 1000) AS purchased_datetime,
       make_timestamp(dateScanned * 1000) AS scanned_datetime,
       CAST(floor((dateScanned - purchaseDate) / 86400000) AS BIGINT) AS days_late
FROM receipt_docs
WHERE purchaseDate IS NOT NULL AND dateScanned - purchaseDate > CAST(30 AS BIGINT) * 86400000
