-- Distinct brand category codes and category labels, NULL included.
SELECT DISTINCT 'category_code' AS column_name, categoryCode AS value FROM brand_docs
UNION ALL
SELECT DISTINCT 'category' AS column_name, category AS value FROM brand_docs
