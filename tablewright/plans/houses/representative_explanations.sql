-- Five greedily picked houses that cover the most important features.
WITH RECURSIVE entries AS (
    SELECT * FROM (
        SELECT house_id, predicted_price, unnest(weights, recursive := true) FROM (SELECT DISTINCT * FROM house_scores)
    ) WHERE feature IS NOT NULL AND isfinite(weight)
), worths AS (
    SELECT feature, sqrt(sum(abs(weight))) AS worth FROM entries GROUP BY feature
), candidates AS (
    SELECT house_id, coalesce(list(DISTINCT {'feature': feature, 'worth': worth}) FILTER (weight <> 0), []) AS covers
    FROM entries JOIN worths USING (feature) GROUP BY house_id
), picks(pick, house_id, n_new_features, gain, coverage, picked, covered) AS (
    SELECT 0, NULL::BIGINT, 0, 0::DOUBLE, 0::DOUBLE, []::BIGINT[], []::VARCHAR[]
    UNION ALL
    SELECT pick + 1, house_id, len(fresh)::INTEGER, gain, coverage + gain, picked || [house_id],
           covered || [cover.feature FOR cover IN fresh]
    FROM (
        SELECT *, coalesce(list_sum([cover.worth FOR cover IN fresh]), 0) AS gain
        FROM (
            SELECT pick, coverage, picked, covered, c.house_id,
                   [cover FOR cover IN covers IF NOT list_contains(covered, cover.feature)] AS fresh
            FROM picks, candidates c WHERE pick < 5 AND NOT list_contains(picked, c.house_id)
        ) QUALIFY gain >= max(gain) OVER () * (1 - 1e-9)
    ) QUALIFY house_id = min(house_id) OVER ()
)
SELECT pick, house_id, n_new_features, gain, coverage FROM picks WHERE pick > 0
