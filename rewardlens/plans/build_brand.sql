-- The typed brand table.
SELECT _id AS brand_id, barcode, brandCode AS brand_code, category, categoryCode AS category_code,
       json_extract_string(cpg, '$."$id"."$oid"') AS cpg_id, topBrand AS top_brand, name
FROM brand_docs
