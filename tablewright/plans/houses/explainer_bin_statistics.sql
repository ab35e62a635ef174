-- The quartile bins of each measure over the training houses.
WITH numbers AS (
    SELECT house_id, lot_frontage, lot_area, overall_qual, overall_cond, year_built, total_bsmt_sf, first_flr_sf,
           gr_liv_area, tot_rms_abv_grd, bedroom_abv_gr, kitchen_abv_gr, garage_cars, garage_area, misc_val
    FROM houses
), cells AS (
    SELECT * FROM (SELECT house_id, COLUMNS(* EXCLUDE house_id)::DOUBLE FROM numbers)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE house_id)))
    WHERE isfinite(x)
), training AS (
    SELECT * FROM cells WHERE house_id IN (SELECT house_id FROM house_scores WHERE split_name = 'train')
), quartiles AS (
    SELECT column_name, list_sort(list_distinct(quantile_cont(x, [0.25, 0.5, 0.75]))) AS edges FROM training GROUP BY ALL
), placed AS (
    SELECT *, len([edge FOR edge IN edges IF edge < x])::INTEGER AS bin FROM training JOIN quartiles USING (column_name)
)
SELECT column_name AS feature, bin, edges[bin] AS lower_edge, edges[bin + 1] AS upper_edge, count(*) AS n_values,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS frequency, avg(x) AS mean, stddev_pop(x) AS stddev
FROM placed GROUP BY column_name, bin, edges
