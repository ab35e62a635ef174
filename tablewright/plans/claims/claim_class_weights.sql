-- The code and the balancing weights of every class of the candidate labels.
WITH cells AS (
    UNPIVOT (
        SELECT COLUMNS(['started_flag', 'policy_holder_type', 'display_name', 'division_name'])::VARCHAR
        FROM claims
    ) ON COLUMNS(*) INTO NAME column_name VALUE level
), counts AS (
    SELECT column_name AS label_column, level AS class_name, count(*) AS n_claims FROM cells GROUP BY ALL
)
SELECT label_column, class_name, (row_number() OVER (same_label ORDER BY class_name) - 1)::INTEGER AS class_code, n_claims,
       sum(n_claims) OVER same_label / (count(*) OVER same_label * n_claims) AS balanced_weight,
       (sum(n_claims) OVER same_label - n_claims) / n_claims AS rest_ratio,
       count(*) OVER same_label <= 20 AS allowed
FROM counts WINDOW same_label AS (PARTITION BY label_column)
