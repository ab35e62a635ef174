-- The description lengths in each cohort.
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
), members AS (
    SELECT claim_id, 'clarity' AS comparison, if(p > 0.7, 'a', 'b') AS cohort FROM verdicts WHERE p > 0.7 OR p < 0.3
    UNION ALL
    SELECT claim_id, 'correctness', if(distance < 5, 'a', 'b') FROM verdicts WHERE p > 0.5
), split_texts AS (
    SELECT claim_id, regexp_extract_all(loss_description, '[A-Za-z]+') AS parts FROM claims
), words AS (
    SELECT * FROM (
        SELECT claim_id, lower(unnest(parts)) AS term, generate_subscripts(parts, 1) AS place FROM split_texts
    ) WHERE term NOT IN (SELECT term FROM lexicon WHERE is_stop)
), lengths AS (
    SELECT claim_id, least(count(*), 14)::INTEGER AS n_words FROM words GROUP BY claim_id
)
SELECT comparison, cohort, n_words, count(*) AS n_claims,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY comparison, cohort) AS percent
FROM members JOIN lengths USING (claim_id) GROUP BY comparison, cohort, n_words
