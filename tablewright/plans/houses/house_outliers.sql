-- The values beyond 1.5 interquartile ranges.
WITH numbers AS (
    SELECT house_id, lot_frontage, lot_area, overall_qual, overall_cond, year_built, total_bsmt_sf, first_flr_sf,
           gr_liv_area, tot_rms_abv_grd, bedroom_abv_gr, kitchen_abv_gr, garage_cars, garage_area, misc_val, sale_price
    FROM houses
), cells AS (
    SELECT * FROM (SELECT house_id, COLUMNS(* EXCLUDE house_id)::DOUBLE FROM numbers)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE house_id)))
    WHERE isfinite(x)
), fences AS (
    SELECT column_name, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM cells GROUP BY column_name)
)
SELECT house_id, column_name, x AS outlier_value, lower_fence, upper_fence
FROM cells JOIN fences USING (column_name) WHERE lower_fence - x > 1e-9 OR x - upper_fence > 1e-9
