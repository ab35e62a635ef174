-- Equal-frequency bins of the positive amounts.
WITH amounts AS (
    SELECT estimate_total AS x, row_number() OVER (ORDER BY estimate_total) - 1 AS place
    FROM claims WHERE isfinite(estimate_total) AND estimate_total > 0
), steps AS (
    SELECT n_bins, unnest(range(n_bins + 1)) * (SELECT max(place) FROM amounts) AS scaled_place
    FROM (VALUES (2), (5), (10), (20)) t(n_bins)
), edges AS (
    SELECT DISTINCT n_bins, below.x + (above.x - below.x) * (scaled_place % n_bins / n_bins) AS edge
    FROM steps
    JOIN amounts below ON below.place = scaled_place // n_bins
    JOIN amounts above ON above.place = (scaled_place + n_bins - 1) // n_bins
), bins AS (
    SELECT n_bins, chr(96 + (row_number() OVER rising)::INTEGER) AS bin, edge AS lower_edge,
           lead(edge, 1, edge) OVER rising AS upper_edge
    FROM edges WINDOW rising AS (PARTITION BY n_bins ORDER BY edge)
)
SELECT *, (SELECT count(*) FROM amounts WHERE x <= upper_edge AND (x > lower_edge OR bin = 'a')) AS n_claims
FROM bins WHERE lower_edge < upper_edge OR bin = 'a'
