-- The control totals that the extracts have to reproduce.
SELECT CASE WHEN loss_year_mo IS NULL THEN 'unknown' WHEN loss_year_mo < 201701 THEN 'upto_2016'
            WHEN loss_year_mo < 201801 THEN '2017' ELSE 'from_2018' END AS period,
       count(*) AS n_claims, min(claim_id) AS min_claim_id, max(claim_id) AS max_claim_id,
       coalesce(sum(length(loss_description)), 0)::BIGINT AS description_chars,
       sum(estimate_total) FILTER (isfinite(estimate_total)) AS total_estimate
FROM claims GROUP BY period
