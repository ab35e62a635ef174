-- Coverage and accuracy when answering only above each confidence threshold.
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
)
SELECT split_name, threshold_percent, count(*) FILTER (p > threshold_percent / 100) AS n_answered, count(*) AS n_total,
       100 * n_answered / n_total AS percent_answered,
       avg((distance = 0)::INTEGER) FILTER (p > threshold_percent / 100) AS accuracy
FROM (SELECT *, unnest([2, 4, 6, 8, 10, 15, 20, 25, 30, 40, 50, 60, 70, 80, 90, 100]) AS threshold_percent FROM verdicts)
GROUP BY split_name, threshold_percent
