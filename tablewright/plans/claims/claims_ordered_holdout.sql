-- The dated claims in time order, with the last fifth held out.
SELECT claim_id, row_number() OVER (ORDER BY loss_year_mo, claim_id) AS position,
       if(position > count(*) OVER () - count(*) OVER () // 5, 'holdout', 'train') AS split_name
FROM claims WHERE loss_year_mo IS NOT NULL
