-- The levels of the learning period (a) and the test period (b).
WITH cells AS (
    UNPIVOT (
        SELECT loss_year_mo, COLUMNS(['city', 'state_code', 'zip', 'division_name', 'display_name', 'comm_or_res'])::VARCHAR
        FROM claims
    ) ON COLUMNS(* EXCLUDE (loss_year_mo)) INTO NAME column_name VALUE level
)
SELECT column_name, level, count(*) FILTER (loss_year_mo < 201701) AS n_a, count(*) FILTER (loss_year_mo >= 201701) AS n_b,
       CASE WHEN n_a > 0 AND n_b > 0 THEN 'both' WHEN n_a > 0 THEN 'only_a' ELSE 'only_b' END AS presence
FROM cells WHERE loss_year_mo IS NOT NULL GROUP BY column_name, level
