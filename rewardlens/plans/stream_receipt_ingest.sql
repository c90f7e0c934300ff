-- Item rows saved per receipt (0 for NULL or empty lists).
SELECT r._id AS receipt_id,
       CAST(coalesce(json_array_length(r.rewardsReceiptItemList), 0) AS BIGINT) AS items
FROM receipt_docs r
