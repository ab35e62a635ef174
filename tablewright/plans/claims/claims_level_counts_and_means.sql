-- The frequency and the amounts of every level.
WITH cells AS (
    UNPIVOT (
        SELECT estimate_total,
            COLUMNS(['franchisor_id', 'city', 'state_code', 'zip', 'division_name', 'display_name', 'policy_holder_type'])::VARCHAR
        FROM claims
    ) ON COLUMNS(* EXCLUDE (estimate_total)) INTO NAME column_name VALUE level
)
SELECT column_name, level, count(*) AS n_claims, 1000 * count(*) / (SELECT count(*) FROM claims) AS per_thousand,
       count(amount) AS n_amounts, avg(amount) AS mean_amount, stddev_samp(amount) AS stddev_amount
FROM (SELECT *, if(isfinite(estimate_total), estimate_total, NULL) AS amount FROM cells) GROUP BY column_name, level
