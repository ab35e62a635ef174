-- The histogram of the positive importances, and the bin that completes 1% of its area.
WITH entries AS (
    SELECT * FROM (
        SELECT house_id, predicted_price, unnest(weights, recursive := true) FROM (SELECT DISTINCT * FROM house_scores)
    ) WHERE feature IS NOT NULL AND isfinite(weight)
), positive AS (
    SELECT sum(abs(weight)) AS x FROM entries GROUP BY feature HAVING x > 0
), figures AS (
    SELECT min(x) AS lo, (max(x) - min(x)) / 1000 AS width, count(*) AS n_all FROM positive HAVING min(x) < max(x)
), placed AS (
    SELECT x, least(floor((x - lo) / width), 999)::INTEGER AS bin FROM positive, figures
), counts AS (
    SELECT bin, count(x) AS n_features, sum(count(x)) OVER (ORDER BY bin) AS so_far
    FROM (SELECT unnest(range(1000))::INTEGER AS bin) LEFT JOIN placed USING (bin) GROUP BY bin
)
SELECT bin, lo + (bin + 1) * width AS upper_edge, n_features, n_features * width AS area, so_far * width AS running_area,
       100 * so_far >= n_all AND 100 * (so_far - n_features) < n_all AS is_cutoff
FROM counts, figures
