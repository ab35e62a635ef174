-- How many bins the predictions are off.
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
SELECT split_name, count(*) AS n, avg(distance) AS mean_distance, avg((distance = 0)::INTEGER) AS share_exact,
       avg((distance <= 1)::INTEGER) AS share_within_1, avg((distance <= 2)::INTEGER) AS share_within_2,
       avg((distance >= 5)::INTEGER) AS share_5_or_more
FROM verdicts GROUP BY split_name
