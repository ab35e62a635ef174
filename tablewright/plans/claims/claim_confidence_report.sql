-- Each scored claim with the accuracy measured at its confidence.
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
), measured AS (
    SELECT *, 100 * avg((distance = 0)::INTEGER) OVER (PARTITION BY split_name, band) AS band_accuracy FROM verdicts
)
SELECT claim_id, split_name, state_code, division_name, estimate_total, actual_bin, predicted_bin, p AS max_probability,
       band, band_accuracy, distance AS bin_distance
FROM measured JOIN claims USING (claim_id)
