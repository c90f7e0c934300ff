-- Percent NULL of every column of the four model tables.
WITH brand AS (
    SELECT _id AS brand_id, barcode, brandCode AS brand_code, category, categoryCode AS category_code,
           json_extract_string(cpg, '$."$id"."$oid"') AS cpg_id, topBrand AS top_brand, name
    FROM brand_docs
), "user" AS (
    SELECT _id AS user_id, state, createdDate AS created_datetime, lastLogin AS last_login_datetime,
           role, active, signUpSource AS sign_up_source
    FROM user_docs
), receipt AS (
    SELECT _id AS receipt_id, bonusPointsEarned AS bonus_points_earned,
           bonusPointsEarnedReason AS bonus_points_earned_reason, createDate AS created_datetime,
           dateScanned AS scanned_datetime, finishedDate AS finished_datetime, modifyDate AS modified_datetime,
           pointsAwardedDate AS points_awarded_datetime,
           TRY_CAST(nullif(regexp_extract(pointsEarned, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS points_earned,
           purchaseDate AS purchased_datetime, purchasedItemCount AS purchased_item_count,
           rewardsReceiptStatus AS rewards_receipt_status,
           TRY_CAST(nullif(regexp_extract(totalSpent, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS total_spent,
           userId AS user_id
    FROM receipt_docs
), raw_items AS (
    SELECT r._id AS receipt_id, j.value AS v
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
), receiptitem AS (
    SELECT 0 AS receipt_item_id, receipt_id,
           v ->> 'barcode' AS barcode, v ->> 'description' AS description,
           TRY_CAST(nullif(regexp_extract(v ->> 'finalPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS final_price,
           TRY_CAST(nullif(regexp_extract(v ->> 'itemPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS item_price,
           TRY_CAST(nullif(regexp_extract(v ->> 'targetPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS target_price,
           TRY_CAST(nullif(regexp_extract(v ->> 'discountedItemPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS discounted_item_price,
           TRY_CAST(nullif(regexp_extract(v ->> 'priceAfterCoupon', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS price_after_coupon,
           TRY_CAST(nullif(regexp_extract(v ->> 'originalFinalPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS original_final_price,
           v ->> 'needsReview' AS needs_review, v ->> 'needsReviewReason' AS needs_review_reason,
           v ->> 'partnerItemId' AS partner_item_id, v ->> 'preventTargetGapPoints' AS prevent_target_gap_points,
           v ->> 'quantityPurchased' AS quantity_purchased, v ->> 'userFlaggedBarcode' AS user_flagged_barcode,
           v ->> 'userFlaggedNewItem' AS user_flagged_new_item,
           TRY_CAST(nullif(regexp_extract(v ->> 'userFlaggedPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS user_flagged_price,
           v ->> 'userFlaggedQuantity' AS user_flagged_quantity, v ->> 'userFlaggedDescription' AS user_flagged_description,
           TRY_CAST(nullif(regexp_extract(v ->> 'pointsEarned', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS points_earned,
           v ->> 'pointsNotAwardedReason' AS points_not_awarded_reason, v ->> 'pointsPayerId' AS points_payer_id,
           v ->> 'rewardsGroup' AS rewards_group, v ->> 'rewardsProductPartnerId' AS rewards_product_partner_id,
           v ->> 'originalMetaBriteBarcode' AS original_metabrite_barcode,
           v ->> 'originalMetaBriteDescription' AS original_metabrite_description,
           v ->> 'originalMetaBriteQuantityPurchased' AS original_metabrite_quantity_purchased,
           TRY_CAST(nullif(regexp_extract(v ->> 'originalMetaBriteItemPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS original_metabrite_item_price,
           v ->> 'metabriteCampaignId' AS metabrite_campaign_id, v ->> 'brandCode' AS brand_code,
           v ->> 'competitorRewardsGroup' AS competitor_rewards_group,
           v ->> 'originalReceiptItemText' AS original_receipt_item_text, v ->> 'itemNumber' AS item_number,
           v ->> 'competitiveProduct' AS competitive_product, v ->> 'deleted' AS deleted
    FROM raw_items
)
SELECT 'brand' AS table_name, column_name,
       CAST(nulls AS DOUBLE) * 100.0 / NULLIF((SELECT count(*) FROM brand), 0) AS null_percent
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM brand) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'user', column_name, CAST(nulls AS DOUBLE) * 100.0 / NULLIF((SELECT count(*) FROM "user"), 0)
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM "user") ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'receipt', column_name, CAST(nulls AS DOUBLE) * 100.0 / NULLIF((SELECT count(*) FROM receipt), 0)
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM receipt) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'receiptitem', column_name, CAST(nulls AS DOUBLE) * 100.0 / NULLIF((SELECT count(*) FROM receiptitem), 0)
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM receiptitem) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
