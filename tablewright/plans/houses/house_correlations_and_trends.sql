-- The correlation and the least-squares line of every ordered pair of numeric columns.
WITH numbers AS (
    SELECT house_id, lot_frontage, lot_area, overall_qual, overall_cond, year_built, total_bsmt_sf, first_flr_sf,
           gr_liv_area, tot_rms_abv_grd, bedroom_abv_gr, kitchen_abv_gr, garage_cars, garage_area, misc_val, sale_price
    FROM houses
), cells AS (
    SELECT * FROM (SELECT house_id, COLUMNS(* EXCLUDE house_id)::DOUBLE FROM numbers)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE house_id)))
), pairs AS (
    SELECT a.column_name AS x_column, b.column_name AS y_column,
           if(isfinite(a.x) AND isfinite(b.x), a.x, NULL) AS x, if(isfinite(a.x) AND isfinite(b.x), b.x, NULL) AS y
    FROM cells a JOIN cells b USING (house_id) WHERE a.column_name <> b.column_name
)
SELECT x_column, y_column, count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
       correlation ** 2 AS r_squared, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       avg(y) - slope * avg(x) AS intercept
FROM pairs GROUP BY x_column, y_column
