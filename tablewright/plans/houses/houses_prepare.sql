-- The houses that are complete once the mostly empty columns are dropped and the known gaps filled.
WITH known AS (
    SELECT * REPLACE (if(isfinite(lot_frontage), lot_frontage, NULL) AS lot_frontage) FROM houses
), gaps AS (
    UNPIVOT (SELECT house_id, COLUMNS(* EXCLUDE house_id) IS NULL FROM known)
    ON COLUMNS(* EXCLUDE house_id) INTO NAME column_name VALUE is_gap
), sparse AS (
    SELECT column_name FROM gaps GROUP BY column_name HAVING 10 * count(*) FILTER (is_gap) > 7 * count(*)
), dropped AS (
    SELECT coalesce(list(name ORDER BY cid), []) AS dropped_columns
    FROM pragma_table_info('houses') WHERE name IN (FROM sparse)
)
SELECT house_id,
       if('lot_frontage' IN dropped_columns, NULL, coalesce(lot_frontage, 60)) AS lot_frontage,
       if('bsmt_qual' IN dropped_columns, NULL, coalesce(bsmt_qual, 'NB')) AS bsmt_qual,
       if('fireplace_qu' IN dropped_columns, NULL, coalesce(fireplace_qu, 'NF')) AS fireplace_qu,
       if('garage_type' IN dropped_columns, NULL, coalesce(garage_type, 'NG')) AS garage_type,
       if('sale_price' IN dropped_columns, NULL, sale_price) AS sale_price, dropped_columns
FROM known, dropped
WHERE house_id NOT IN (
    SELECT house_id FROM gaps
    WHERE is_gap AND column_name NOT IN (FROM sparse)
      AND column_name NOT IN ('lot_frontage', 'bsmt_qual', 'fireplace_qu', 'garage_type')
)
