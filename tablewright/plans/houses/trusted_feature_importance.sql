-- The features by their weights for the houses predicted within 10%.
WITH entries AS (
    SELECT * FROM (
        SELECT house_id, predicted_price, unnest(weights, recursive := true) FROM (SELECT DISTINCT * FROM house_scores)
    ) WHERE feature IS NOT NULL AND isfinite(weight)
), trusted_weights AS (
    SELECT feature, if(
        sale_price <> 0 AND isfinite(predicted_price) AND 10 * abs(sale_price - predicted_price) <= abs(sale_price), weight, NULL
    ) AS weight
    FROM entries LEFT JOIN houses USING (house_id)
), sums AS (
    SELECT feature, count(weight) AS n_weights, coalesce(sum(abs(weight)), 0) AS importance FROM trusted_weights GROUP BY ALL
)
SELECT *, (row_number() OVER (ORDER BY importance DESC, feature))::INTEGER AS position FROM sums
