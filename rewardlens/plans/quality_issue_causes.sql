-- Combinations of values that hold a fair part of an issue's receipts, and in which the issue is clearly more frequent.
WITH receipts AS (
    SELECT rewardsReceiptStatus AS status, CAST(date_trunc('month', make_timestamp(dateScanned * 1000)) AS DATE) AS scan_month,
           userId IS NOT NULL AND userId IN (SELECT _id FROM user_docs) AS known_user,
           coalesce(json_array_length(rewardsReceiptItemList), 0) > 0 AS has_items,
           unnest([
               {'issue': 'bonus_mismatch', 'has': (bonusPointsEarned IS NULL) <> (bonusPointsEarnedReason IS NULL)},
               {'issue': 'points_without_award_date', 'has': pointsAwardedDate IS NULL
                   AND coalesce(regexp_matches(pointsEarned, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$'), false)},
               {'issue': 'no_purchase_date', 'has': purchaseDate IS NULL},
               {'issue': 'no_item_count', 'has': purchasedItemCount IS NULL}]) AS i
    FROM receipt_docs
), groups AS (
    SELECT i.issue AS issue, status, scan_month, known_user, has_items,
           grouping_id(status, scan_month, known_user, has_items) AS unset,
           CAST(count(*) AS BIGINT) AS receipts, CAST(count(*) FILTER (i.has) AS BIGINT) AS affected
    FROM receipts GROUP BY i.issue, CUBE (status, scan_month, known_user, has_items)
)
SELECT issue, status, scan_month, known_user, has_items, receipts, affected, affected / receipts AS rate
FROM groups g
WHERE unset < 15 AND affected > 0
  AND affected * 20 >= (SELECT affected FROM groups t WHERE t.issue = g.issue AND t.unset = 15)
  AND NOT EXISTS (
      SELECT 1 FROM groups w
      WHERE w.issue = g.issue AND w.unset > g.unset AND (w.unset & g.unset) = g.unset AND bit_count(w.unset) = bit_count(g.unset) + 1
        AND (w.status IS NULL OR w.status = g.status) AND (w.scan_month IS NULL OR w.scan_month = g.scan_month)
        AND (w.known_user IS NULL OR w.known_user = g.known_user) AND (w.has_items IS NULL OR w.has_items = g.has_items)
        AND 5 * g.affected * w.receipts < 6 * w.affected * g.receipts)
