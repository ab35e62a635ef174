-- The area under the ROC curve, from the rank sum of the positives, and the accuracy at 0.5.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY target_name ORDER BY probability)
              + (count(*) OVER (PARTITION BY target_name, probability) - 1) / 2 AS mid_rank
    FROM (SELECT DISTINCT * FROM flag_scores WHERE actual IN (0, 1) AND isfinite(probability))
)
SELECT target_name, count(*) FILTER (actual = 1) AS n_positive, count(*) FILTER (actual = 0) AS n_negative,
       (sum(mid_rank * actual) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc,
       avg(((probability >= 0.5) = (actual = 1))::INTEGER) AS accuracy_inclusive,
       avg(((probability > 0.5) = (actual = 1))::INTEGER) AS accuracy_strict
FROM ranked GROUP BY target_name
