-- Brands with a missing top-brand flag read as false.
SELECT _id AS brand_id, coalesce(topBrand, false) AS top_brand FROM brand_docs
