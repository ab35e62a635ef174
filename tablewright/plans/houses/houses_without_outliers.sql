-- The houses whose price and sizes all lie within 1.5 interquartile ranges.
WITH cells AS (
    UNPIVOT (SELECT house_id, COLUMNS(['lot_area', 'gr_liv_area', 'sale_price'])::DOUBLE FROM houses)
    ON COLUMNS(* EXCLUDE house_id) INTO NAME column_name VALUE x
), fences AS (
    SELECT column_name, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM cells GROUP BY column_name)
)
SELECT house_id, lot_area, gr_liv_area, sale_price FROM houses
WHERE house_id NOT IN (
    SELECT house_id FROM cells JOIN fences USING (column_name) WHERE x NOT BETWEEN lower_fence AND upper_fence
)
