-- The distinct values and the top value of each text column.
WITH texts AS (
    SELECT city, state_code, zip, loss_address_zip, division_name, display_name, comm_or_res, policy_holder_type,
           loss_type, loss_source_display_name, loss_description
    FROM claims
), counts AS (
    SELECT column_name, level, count(level) AS n_level
    FROM texts UNPIVOT INCLUDE NULLS (level FOR column_name IN (COLUMNS(*))) GROUP BY ALL
)
SELECT column_name, sum(n_level)::BIGINT AS n, count(level) AS n_distinct, count(DISTINCT lower(level)) AS n_distinct_lower,
       count(DISTINCT regexp_replace(lower(level), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS n_distinct_stripped,
       first(level ORDER BY n_level DESC, level) AS top_value, max(n_level) AS top_count,
       (sum(if(column_name = 'loss_description', 0, count(level))) OVER ())::BIGINT AS one_hot_width
FROM counts GROUP BY column_name
