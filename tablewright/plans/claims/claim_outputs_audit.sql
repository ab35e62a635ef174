-- The repeats, contradictions and unmatched rows in the yes/no scores.
WITH checked AS (
    SELECT s.*, c.claim_id IS NULL AS is_unknown,
           CASE WHEN s.target_name = 'estimate_nonzero' AND isfinite(estimate_total) THEN (estimate_total > 0)::INTEGER
                WHEN s.target_name = 'started_flag' THEN started_flag END AS truth,
           NOT EXISTS (FROM flag_scores o WHERE o.claim_id = s.claim_id AND o.target_name <> s.target_name) AS is_unpaired
    FROM flag_scores s LEFT JOIN claims c ON s.claim_id = c.claim_id
)
SELECT target_name, count(*) AS n_rows, count(DISTINCT claim_id) AS n_claims,
       count(*) FILTER (isfinite(probability) AND decision = if(probability > 0.5, 0, 1)) AS n_bad_decision,
       count(*) FILTER (actual <> truth) AS n_bad_actual, count(*) FILTER (is_unknown) AS n_unknown,
       count(*) FILTER (is_unpaired) AS n_unpaired, avg((decision = actual)::INTEGER) AS accuracy
FROM checked GROUP BY target_name
