-- The houses in each band of overall quality.
WITH graded AS (
    SELECT house_id, CASE WHEN overall_qual IS NULL THEN 'ungraded' WHEN overall_qual < 5 THEN 'poor'
                          WHEN overall_qual <= 6 THEN 'average' ELSE 'good' END AS band
    FROM houses
)
SELECT band, count(house_id) AS n_houses, 100 * count(house_id) / (SELECT count(*) FROM houses) AS percent
FROM (VALUES ('poor'), ('average'), ('good'), ('ungraded')) t(band) LEFT JOIN graded USING (band) GROUP BY band
