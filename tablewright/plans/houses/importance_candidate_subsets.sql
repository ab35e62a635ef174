-- The members of every candidate feature subset.
WITH entries AS (
    SELECT * FROM (
        SELECT house_id, predicted_price, unnest(weights, recursive := true) FROM (SELECT DISTINCT * FROM house_scores)
    ) WHERE feature IS NOT NULL AND isfinite(weight)
), ranking AS (
    SELECT feature, count(*) AS n_weights, sum(abs(weight)) AS importance,
           row_number() OVER (ORDER BY sum(abs(weight)) DESC, feature)::INTEGER AS position
    FROM entries GROUP BY feature
), members AS (
    SELECT 'all' AS subset_name, feature, position FROM ranking
    UNION ALL
    SELECT if(importance > 0, 'non_zero', 'zero'), feature, position FROM ranking
    UNION ALL
    SELECT 'drop_' || p, feature, position FROM ranking, range(5, 100, 5) t(p)
    WHERE 100 * (position - 1) < (SELECT count(*) FROM ranking) * (100 - p)
)
SELECT *, (count(*) OVER (PARTITION BY subset_name))::INTEGER AS subset_size FROM members
