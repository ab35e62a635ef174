-- The rate of every level in the two cohorts of each comparison.
WITH usable AS (
    SELECT DISTINCT * FROM bin_scores
    WHERE regexp_full_match(actual_bin, '[a-j]') AND len(probabilities) = 10
      AND len([p FOR p IN probabilities IF p BETWEEN 0 AND 1]) = 10
), verdicts AS (
    SELECT claim_id, split_name, actual_bin, list_max(probabilities) AS p,
           chr(96 + list_position(probabilities, p)) AS predicted_bin,
           least(floor(10 * p), 9)::INTEGER AS band,
           abs(ascii(predicted_bin) - ascii(actual_bin)) AS distance
    FROM usable
), members AS (
    SELECT claim_id, 'clarity' AS comparison, if(p > 0.7, 'a', 'b') AS cohort FROM verdicts WHERE p > 0.7 OR p < 0.3
    UNION ALL
    SELECT claim_id, 'correctness', if(distance < 5, 'a', 'b') FROM verdicts WHERE p > 0.5
), known AS (
    SELECT * FROM members JOIN claims USING (claim_id)
), sizes AS (
    SELECT comparison, count(*) FILTER (cohort = 'a') AS size_a, count(*) FILTER (cohort = 'b') AS size_b FROM known GROUP BY ALL
), cells AS (
    UNPIVOT (
        SELECT comparison, cohort,
            COLUMNS(['state_code', 'division_name', 'display_name', 'comm_or_res', 'policy_holder_type'])::VARCHAR
        FROM known
    ) ON COLUMNS(* EXCLUDE (comparison, cohort)) INTO NAME column_name VALUE level
), counts AS (
    SELECT comparison, column_name, level, count(*) FILTER (cohort = 'a') AS n_a, count(*) FILTER (cohort = 'b') AS n_b
    FROM cells GROUP BY ALL
)
SELECT counts.*, if(n_a = 0, 0, 1000 * n_a / size_a) AS rate_a, if(n_b = 0, 0, 1000 * n_b / size_b) AS rate_b,
       CASE WHEN n_b = 0 THEN 'only_a' WHEN n_a = 0 THEN 'only_b' ELSE 'both' END AS presence,
       if(presence = 'both', rate_a / rate_b, NULL) AS ratio,
       CASE WHEN presence <> 'both' THEN NULL
            WHEN rate_a > 10 AND n_a * size_b > 3 * n_b * size_a THEN 'a'
            WHEN rate_b > 10 AND 5 * n_a * size_b < n_b * size_a THEN 'b' END AS leaning
FROM counts JOIN sizes USING (comparison)
