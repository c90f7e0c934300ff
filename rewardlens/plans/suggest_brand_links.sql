-- Texts of items without a known brand code, with the brands whose names they resemble most, if at least by half.
WITH items AS (
    SELECT row_number() OVER () AS item, j.value ->> 'brandCode' AS brandCode,
           [j.value ->> 'brandCode', j.value ->> 'description', j.value ->> 'rewardsGroup'] AS texts
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
), texts AS (
    SELECT text, CAST(count(DISTINCT item) AS BIGINT) AS items
    FROM (SELECT item, unnest(texts) AS text FROM items
          WHERE brandCode IS NULL OR brandCode NOT IN (SELECT brandCode FROM brand_docs WHERE brandCode IS NOT NULL))
    WHERE text IS NOT NULL GROUP BY text
), split AS (
    SELECT text, regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+') AS words FROM texts
), brands AS (
    SELECT _id, name, regexp_extract_all(lower(name), '[\p{L}\p{Nd}]+') AS words FROM brand_docs
), runs AS (
    SELECT DISTINCT text, n, words[i : i + n - 1] AS run
    FROM split, (SELECT DISTINCT len(words) AS n FROM brands WHERE len(words) > 0), unnest(range(1, greatest(len(words) - n + 1, 1) + 1)) t(i)
    WHERE len(words) > 0
), run_pieces AS (
    SELECT *, list_distinct(flatten([[substr(' ' || w || ' ', i, 3) for i in range(1, length(w) + 1)] for w in run])) AS pieces FROM runs
), brand_pieces AS (
    SELECT *, list_distinct(flatten([[substr(' ' || w || ' ', i, 3) for i in range(1, length(w) + 1)] for w in words])) AS pieces
    FROM brands WHERE len(words) > 0
), alike AS (
    SELECT r.text, b._id, b.name, max(len(list_intersect(r.pieces, b.pieces))
           / (len(r.pieces) + len(b.pieces) - len(list_intersect(r.pieces, b.pieces)))) AS likeness
    FROM run_pieces r JOIN brand_pieces b ON r.n = len(b.words)
    GROUP BY ALL
)
SELECT text AS item_text, _id AS brand_id, name AS brand_name, likeness, items
FROM alike JOIN texts USING (text)
WHERE likeness >= 0.5
QUALIFY likeness = max(likeness) OVER (PARTITION BY text)
