-- The missing values of each column, worst first.
WITH gaps AS (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT * REPLACE (if(isnan(estimate_total), NULL, estimate_total) AS estimate_total) FROM claims)
    ) ON COLUMNS(*) INTO NAME column_name VALUE n_null
), total AS (
    SELECT count(*) AS n FROM claims
)
SELECT column_name, n_null, ((20000 * n_null + n) // (2 * n)) / 100 AS percent_null, 10 * n_null > 7 * n AS is_sparse,
       row_number() OVER (ORDER BY n_null DESC, column_name)::INTEGER AS position
FROM gaps, total
