-- The share and the accuracy of each tenth of confidence.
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
), grid AS (
    SELECT split_name, unnest(range(10))::INTEGER AS band FROM (SELECT DISTINCT split_name FROM verdicts)
)
SELECT split_name, band, count(*) FILTER (distance = 0) AS n_right, count(*) FILTER (distance > 0) AS n_wrong,
       count(claim_id) AS n, 100 * n / sum(count(claim_id)) OVER (PARTITION BY split_name) AS percent_of_scores,
       100 * n_right / nullif(n, 0) AS accuracy
FROM grid LEFT JOIN verdicts USING (split_name, band) GROUP BY split_name, band
