-- Every measure of every house, scaled by the training houses.
WITH numbers AS (
    SELECT house_id, lot_frontage, lot_area, overall_qual, overall_cond, year_built, total_bsmt_sf, first_flr_sf,
           gr_liv_area, tot_rms_abv_grd, bedroom_abv_gr, kitchen_abv_gr, garage_cars, garage_area, misc_val
    FROM houses
), cells AS (
    SELECT * FROM (SELECT house_id, COLUMNS(* EXCLUDE house_id)::DOUBLE FROM numbers)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE house_id)))
), trained AS (
    SELECT column_name, avg(x) AS mean, stddev_samp(x) AS sample_spread, stddev_pop(x) AS spread, min(x) AS lo, max(x) AS hi
    FROM cells WHERE isfinite(x) AND house_id IN (SELECT house_id FROM house_scores WHERE split_name = 'train') GROUP BY ALL
)
SELECT house_id, cells.column_name,
       CASE WHEN lo < hi THEN (x - mean) / sample_spread WHEN lo = hi THEN 0 END AS z_sample,
       CASE WHEN lo < hi THEN (x - mean) / spread WHEN lo = hi THEN 0 END AS z_population,
       CASE WHEN lo < hi THEN (x - lo) / (hi - lo) WHEN lo = hi THEN 0 END AS unit_scaled,
       2 * unit_scaled - 1 AS signed_scaled
FROM cells LEFT JOIN trained ON trained.column_name = if(isfinite(x), cells.column_name, NULL)
