-- Each measure's strongest correlation with an earlier one.
WITH numbers AS (
    SELECT house_id, lot_frontage, lot_area, overall_qual, overall_cond, year_built, total_bsmt_sf, first_flr_sf,
           gr_liv_area, tot_rms_abv_grd, bedroom_abv_gr, kitchen_abv_gr, garage_cars, garage_area, misc_val
    FROM houses
), cells AS (
    SELECT * FROM (SELECT house_id, COLUMNS(* EXCLUDE house_id)::DOUBLE FROM numbers)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE house_id)))
), measures AS (
    SELECT name AS column_name, (row_number() OVER (ORDER BY cid))::INTEGER AS position
    FROM pragma_table_info('houses') WHERE name IN (SELECT column_name FROM cells)
), placed AS (
    SELECT * FROM cells JOIN measures USING (column_name) WHERE isfinite(x)
), strengths AS (
    SELECT a.position, b.column_name AS other, b.position AS other_position, abs(corr(a.x, b.x)) AS strength
    FROM placed a JOIN placed b USING (house_id) WHERE b.position < a.position
    GROUP BY ALL HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)
)
SELECT column_name AS feature, position, max(strength) AS max_abs_correlation,
       first(other ORDER BY round(strength, 12) DESC, other_position) AS partner,
       coalesce(max(strength) >= 0.8, false) AS dropped
FROM measures LEFT JOIN strengths USING (position) GROUP BY column_name, position
