-- The thirty words most typical of each cohort.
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
), used AS (
    SELECT * FROM members JOIN words USING (claim_id)
), sizes AS (
    SELECT comparison, count(DISTINCT claim_id) FILTER (cohort = 'a') AS size_a,
           count(DISTINCT claim_id) FILTER (cohort = 'b') AS size_b
    FROM used GROUP BY comparison
), rates AS (
    SELECT comparison, term, count(*) FILTER (cohort = 'a') AS n_a, count(*) FILTER (cohort = 'b') AS n_b,
           1000 * n_a / size_a AS rate_a, 1000 * n_b / size_b AS rate_b
    FROM used JOIN sizes USING (comparison) GROUP BY comparison, term, size_a, size_b HAVING n_a > 0 AND n_b > 0
), sides AS (
    SELECT *, 'a' AS side, n_b / n_a AS mildness FROM rates WHERE rate_a >= 10
    UNION ALL
    SELECT *, 'b', n_a / n_b FROM rates WHERE rate_b >= 10
)
SELECT comparison, side, (row_number() OVER (PARTITION BY comparison, side ORDER BY mildness, term))::INTEGER AS position,
       term, rate_a, rate_b, rate_a / rate_b AS ratio
FROM sides QUALIFY position <= 30
