-- Per category label: brands, brands missing a code, distinct codes.
SELECT category,
       CAST(count(*) AS BIGINT) AS brands,
       CAST(count(*) FILTER (WHERE categoryCode IS NULL) AS BIGINT) AS missing_codes,
       CAST(count(DISTINCT categoryCode) AS BIGINT) AS distinct_codes
FROM brand_docs GROUP BY category
