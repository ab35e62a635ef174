-- The amount and the counts per period, with exact percentiles.
WITH cells AS (
    SELECT CASE WHEN loss_year_mo IS NULL THEN 'unknown' WHEN loss_year_mo < 201701 THEN 'upto_2016'
                ELSE 'from_2017' END AS period,
           unnest(['estimate_total', 'note_count', 'photo_count', 'job_count', 'claim_count']) AS column_name,
           unnest([if(isfinite(estimate_total), estimate_total, NULL), note_count, photo_count, job_count, claim_count]) AS x
    FROM claims
)
SELECT period, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value,
       quantile_cont(x, [0.01, 0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9, 0.99]) AS percentiles,
       max(x) AS max_value
FROM cells GROUP BY period, column_name
