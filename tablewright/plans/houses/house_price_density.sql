-- The Gaussian kernel density of the prices at 100 points.
WITH figures AS (
    SELECT stddev_samp(sale_price) * count(sale_price) ** -0.2 AS h, min(sale_price) - 3 * h AS lo, max(sale_price) + 3 * h AS hi
    FROM houses HAVING min(sale_price) < max(sale_price)
), curve AS (
    SELECT i::INTEGER AS point, lo + i * (hi - lo) / 99 AS price,
           avg(exp(-(((lo + i * (hi - lo) / 99 - sale_price) / h) ** 2) / 2)) / (h * sqrt(2 * pi())) AS estimate
    FROM figures, range(100) t(i), houses GROUP BY i, lo, hi, h
)
SELECT point, price, if(estimate < 1e-30, 0, estimate) AS density FROM curve
