-- How often each table's supposed key is null or repeated.
WITH keys(table_name, key_text) AS (
    SELECT 'claims', claim_id::VARCHAR FROM claims
    UNION ALL
    SELECT 'houses', house_id::VARCHAR FROM houses
    UNION ALL
    SELECT 'freight_orders', order_id::VARCHAR FROM freight_orders
    UNION ALL
    SELECT 'freight_lines', order_id || '/' || product_id FROM freight_lines
    UNION ALL
    SELECT 'flag_scores', claim_id || '/' || target_name FROM flag_scores
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, key_text) AS n FROM keys
)
SELECT table_name, count(*) AS n_rows, count(DISTINCT key_text) AS n_keys, count(*) - count(key_text) AS n_null_keys,
       count(DISTINCT key_text) FILTER (n > 1) AS n_repeated_keys, n_rows = n_keys AS is_usable
FROM counted GROUP BY table_name
