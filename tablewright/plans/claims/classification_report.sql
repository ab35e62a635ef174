-- Precision, recall and F-scores per amount bin, and their averages.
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
), per_class AS (
    SELECT split_name, letter AS class_name, count(*) FILTER (actual_bin = letter) AS support,
           coalesce(avg((distance = 0)::INTEGER) FILTER (predicted_bin = letter), 0) AS p,
           coalesce(avg((distance = 0)::INTEGER) FILTER (actual_bin = letter), 0) AS r
    FROM verdicts, (SELECT chr(97 + i::INTEGER) AS letter FROM range(10) t(i)) GROUP BY split_name, letter
), scored AS (
    SELECT split_name, class_name, support, p AS "precision", r AS recall,
           if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1, if(p + r = 0, 0, 1.25 * p * r / (0.25 * p + r)) AS f_half
    FROM per_class
)
SELECT * FROM scored
UNION ALL
SELECT split_name, 'macro', sum(support)::BIGINT, avg("precision"), avg(recall), avg(f1), avg(f_half)
FROM scored GROUP BY split_name
UNION ALL
SELECT split_name, 'weighted', sum(support)::BIGINT, weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), weighted_avg(f_half, support)
FROM scored GROUP BY split_name
UNION ALL
SELECT split_name, 'micro', n, accuracy, accuracy, accuracy, accuracy
FROM (SELECT split_name, count(*) AS n, avg((distance = 0)::INTEGER) AS accuracy FROM verdicts GROUP BY split_name)
