-- Each claim's non-zero slots in the layout of the learning period.
WITH cells AS (
    SELECT claim_id, loss_year_mo, unnest(range(6)) AS place,
           unnest([city, state_code, zip, division_name, display_name, comm_or_res]) AS level
    FROM claims
), layout AS (
    SELECT place, level, 3 + row_number() OVER (ORDER BY place, level) AS slot
    FROM cells WHERE loss_year_mo < 201701 AND level IS NOT NULL GROUP BY place, level
), entries AS (
    SELECT claim_id, unnest(range(4)) AS slot, unnest([note_count, photo_count, job_count, claim_count]) AS amount FROM claims
    UNION ALL
    SELECT claim_id, slot, 1 FROM cells JOIN layout USING (place, level)
)
SELECT claim_id, (SELECT 4 + count(*) FROM layout)::INTEGER AS n_slots,
       coalesce(list(slot::INTEGER ORDER BY slot) FILTER (amount <> 0), []) AS slots,
       coalesce(list(amount ORDER BY slot) FILTER (amount <> 0), []) AS slot_values
FROM entries GROUP BY claim_id
