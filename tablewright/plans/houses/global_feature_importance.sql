-- The features by summed absolute weight, with their score and source column.
WITH entries AS (
    SELECT * FROM (
        SELECT house_id, predicted_price, unnest(weights, recursive := true) FROM (SELECT DISTINCT * FROM house_scores)
    ) WHERE feature IS NOT NULL AND isfinite(weight)
), ranking AS (
    SELECT feature, count(*) AS n_weights, sum(abs(weight)) AS importance,
           row_number() OVER (ORDER BY sum(abs(weight)) DESC, feature)::INTEGER AS position
    FROM entries GROUP BY feature
), scored AS (
    SELECT *, coalesce(
        100 * (importance - min(importance) OVER ()) / nullif(max(importance) OVER () - min(importance) OVER (), 0), 0
    ) AS score
    FROM ranking
)
SELECT *, score >= 5 AS selected, (
    SELECT arg_max(name, length(name)) FROM pragma_table_info('houses') WHERE feature = name OR starts_with(feature, name || '_')
) AS source_column
FROM scored
