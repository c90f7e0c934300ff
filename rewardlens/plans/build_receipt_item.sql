-- The typed receipt item table with dense ids ordered by receipt id and list position.
WITH raw_items AS (
    SELECT r._id AS receipt_id, CAST(j.key AS INTEGER) AS pos, j.value AS v
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
)
SELECT CAST(row_number() OVER (ORDER BY receipt_id, pos) AS BIGINT) AS receipt_item_id,
       receipt_id,
       v ->> 'barcode' AS barcode,
       v ->> 'description' AS description,
       TRY_CAST(nullif(regexp_extract(v ->> 'finalPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS final_price,
       TRY_CAST(nullif(regexp_extract(v ->> 'itemPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS item_price,
       TRY_CAST(nullif(regexp_extract(v ->> 'targetPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS target_price,
       TRY_CAST(nullif(regexp_extract(v ->> 'discountedItemPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS discounted_item_price,
       TRY_CAST(nullif(regexp_extract(v ->> 'priceAfterCoupon', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS price_after_coupon,
       TRY_CAST(nullif(regexp_extract(v ->> 'originalFinalPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS original_final_price,
       CAST(v ->> 'needsReview' AS BOOLEAN) AS needs_review,
       v ->> 'needsReviewReason' AS needs_review_reason,
       v ->> 'partnerItemId' AS partner_item_id,
       CAST(v ->> 'preventTargetGapPoints' AS BOOLEAN) AS prevent_target_gap_points,
       CAST(v ->> 'quantityPurchased' AS BIGINT) AS quantity_purchased,
       v ->> 'userFlaggedBarcode' AS user_flagged_barcode,
       CAST(v ->> 'userFlaggedNewItem' AS BOOLEAN) AS user_flagged_new_item,
       TRY_CAST(nullif(regexp_extract(v ->> 'userFlaggedPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS user_flagged_price,
       CAST(v ->> 'userFlaggedQuantity' AS BIGINT) AS user_flagged_quantity,
       v ->> 'userFlaggedDescription' AS user_flagged_description,
       TRY_CAST(nullif(regexp_extract(v ->> 'pointsEarned', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS points_earned,
       v ->> 'pointsNotAwardedReason' AS points_not_awarded_reason,
       v ->> 'pointsPayerId' AS points_payer_id,
       v ->> 'rewardsGroup' AS rewards_group,
       v ->> 'rewardsProductPartnerId' AS rewards_product_partner_id,
       v ->> 'originalMetaBriteBarcode' AS original_metabrite_barcode,
       v ->> 'originalMetaBriteDescription' AS original_metabrite_description,
       CAST(v ->> 'originalMetaBriteQuantityPurchased' AS BIGINT) AS original_metabrite_quantity_purchased,
       TRY_CAST(nullif(regexp_extract(v ->> 'originalMetaBriteItemPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS original_metabrite_item_price,
       v ->> 'metabriteCampaignId' AS metabrite_campaign_id,
       v ->> 'brandCode' AS brand_code,
       v ->> 'competitorRewardsGroup' AS competitor_rewards_group,
       v ->> 'originalReceiptItemText' AS original_receipt_item_text,
       v ->> 'itemNumber' AS item_number,
       CAST(v ->> 'competitiveProduct' AS BOOLEAN) AS competitive_product,
       CAST(v ->> 'deleted' AS BOOLEAN) AS deleted
FROM raw_items
