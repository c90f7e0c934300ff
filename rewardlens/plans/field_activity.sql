-- Per raw item field: items carrying it and the first and last scan time seen.
WITH fields(field) AS (VALUES
    ('barcode'), ('description'), ('finalPrice'), ('itemPrice'), ('targetPrice'),
    ('discountedItemPrice'), ('priceAfterCoupon'), ('originalFinalPrice'), ('needsReview'),
    ('needsReviewReason'), ('partnerItemId'), ('preventTargetGapPoints'), ('quantityPurchased'),
    ('userFlaggedBarcode'), ('userFlaggedNewItem'), ('userFlaggedPrice'), ('userFlaggedQuantity'),
    ('userFlaggedDescription'), ('pointsEarned'), ('pointsNotAwardedReason'), ('pointsPayerId'),
    ('rewardsGroup'), ('rewardsProductPartnerId'), ('originalMetaBriteBarcode'),
    ('originalMetaBriteDescription'), ('originalMetaBriteQuantityPurchased'),
    ('originalMetaBriteItemPrice'), ('metabriteCampaignId'), ('brandCode'), ('competitorRewardsGroup'),
    ('originalReceiptItemText'), ('itemNumber'), ('competitiveProduct'), ('deleted')
), present AS (
    SELECT f.key AS field, r.dateScanned
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j, json_each(j.value) f
    WHERE json_type(j.value) = 'OBJECT' AND json_type(f.value) <> 'NULL'
)
SELECT fields.field,
       CAST(count(p.field) AS BIGINT) AS populated,
       make_timestamp(min(p.dateScanned) * 1000) AS first_seen,
       make_timestamp(max(p.dateScanned) * 1000) AS last_seen
FROM fields LEFT JOIN present p ON p.field = fields.field
GROUP BY fields.field
