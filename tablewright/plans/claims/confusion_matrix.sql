-- Actual against predicted amount bins, empty cells included.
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
), letters AS (
    SELECT chr(97 + i::INTEGER) AS letter FROM range(10) t(i)
), grid AS (
    SELECT split_name, a.letter AS actual_bin, b.letter AS predicted_bin
    FROM (SELECT DISTINCT split_name FROM verdicts), letters a, letters b
)
SELECT split_name, actual_bin, predicted_bin, count(claim_id) AS n,
       (sum(count(claim_id)) OVER (PARTITION BY split_name, actual_bin))::BIGINT AS row_total,
       100 * n / nullif(row_total, 0) AS row_percent
FROM grid LEFT JOIN verdicts USING (split_name, actual_bin, predicted_bin) GROUP BY split_name, actual_bin, predicted_bin
