-- The accuracy within the bands that are more accurate than each cutoff.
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
), judged AS (
    SELECT *, unnest(range(10, 100, 10))::INTEGER AS cutoff
    FROM (SELECT split_name, count(*) AS n_all, count(*) FILTER (distance = 0) AS n_right FROM verdicts GROUP BY split_name, band)
)
SELECT split_name, cutoff, sum(is_trusted)::INTEGER AS n_bands, sum(is_trusted * n_all)::BIGINT AS n,
       sum(is_trusted * n_right) / nullif(n, 0) AS accuracy
FROM (SELECT *, (100 * n_right > cutoff * n_all)::INTEGER AS is_trusted FROM judged) GROUP BY split_name, cutoff
