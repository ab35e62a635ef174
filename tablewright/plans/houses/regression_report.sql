-- The price model's errors on each split.
WITH scored AS (
    SELECT split_name, sale_price::DOUBLE AS price, sale_price - predicted_price AS miss
    FROM (SELECT DISTINCT * FROM house_scores) JOIN houses USING (house_id)
    WHERE isfinite(predicted_price) AND sale_price IS NOT NULL
)
SELECT split_name, count(*) AS n, avg(abs(miss)) AS mae, avg(miss * miss) AS mse, sqrt(mse) AS rmse,
       100 * rmse / nullif(avg(price), 0) AS percent_error, 1 - mse / nullif(var_pop(price), 0) AS r_squared,
       1 - var_pop(miss) / nullif(var_pop(price), 0) AS explained_variance,
       avg((price - (SELECT avg(price) FROM scored WHERE split_name = 'train')) ** 2) AS baseline_mse
FROM scored GROUP BY split_name
