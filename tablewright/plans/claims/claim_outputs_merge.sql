-- The claims with exactly one score from each yes/no model.
WITH sole AS (
    SELECT * REPLACE (if(isfinite(probability), probability, NULL) AS probability)
    FROM (SELECT DISTINCT * FROM flag_scores) QUALIFY count(*) OVER (PARTITION BY claim_id, target_name) = 1
)
SELECT c.claim_id, loss_year_mo, city, state_code, division_name, estimate_total,
       e.actual AS estimate_nonzero, e.probability AS probability_of_estimate_nonzero,
       e.decision AS prediction_of_estimate_nonzero,
       s.actual AS started_flag, s.probability AS probability_of_started_flag, s.decision AS prediction_of_started_flag
FROM claims c
JOIN sole e ON e.claim_id = c.claim_id AND e.target_name = 'estimate_nonzero'
JOIN sole s ON s.claim_id = c.claim_id AND s.target_name = 'started_flag'
WHERE isfinite(estimate_total) AND estimate_total >= 0
