-- Ten equal-width bins per numeric column.
WITH numbers AS (
    SELECT house_id, lot_frontage, lot_area, overall_qual, overall_cond, year_built, total_bsmt_sf, first_flr_sf,
           gr_liv_area, tot_rms_abv_grd, bedroom_abv_gr, kitchen_abv_gr, garage_cars, garage_area, misc_val, sale_price
    FROM houses
), cells AS (
    SELECT * FROM (SELECT house_id, COLUMNS(* EXCLUDE house_id)::DOUBLE FROM numbers)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE house_id)))
    WHERE isfinite(x)
), ranges AS (
    SELECT column_name, min(x) - (min(x) = max(x))::INTEGER / 2 AS lo, max(x) + (min(x) = max(x))::INTEGER / 2 AS hi
    FROM cells GROUP BY column_name
), placed AS (
    SELECT column_name, x, least(floor(10 * (x - lo) / (hi - lo)), 9)::INTEGER AS bin FROM cells JOIN ranges USING (column_name)
)
SELECT column_name, bin, lo + bin * (hi - lo) / 10 AS lower_edge, lo + (bin + 1) * (hi - lo) / 10 AS upper_edge, count(x) AS n
FROM (SELECT *, unnest(range(10))::INTEGER AS bin FROM ranges) LEFT JOIN placed USING (column_name, bin)
GROUP BY column_name, bin, lo, hi
