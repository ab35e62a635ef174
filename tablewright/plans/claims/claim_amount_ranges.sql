-- The claims in each fixed amount range.
WITH edges AS (
    SELECT [-1, 5000, 10000, 15000, 20000, 25000, 30000, 40000, 50000, 100000, 150000, 200000, 1700000000]::BIGINT[] AS edge
), bins AS (
    SELECT chr(96 + i::INTEGER) AS bin, edge[i] AS lower_edge, edge[i + 1] AS upper_edge FROM edges, range(1, 13) t(i)
    UNION ALL
    SELECT 'none', NULL, NULL
), placed AS (
    SELECT claim_id, started_flag, coalesce(bin, 'none') AS bin
    FROM claims LEFT JOIN bins ON estimate_total > lower_edge AND estimate_total <= upper_edge
)
SELECT bin, lower_edge, upper_edge, count(claim_id) AS n_claims,
       100 * count(claim_id) / (SELECT count(*) FROM claims) AS percent, count(*) FILTER (started_flag = 1) AS n_started
FROM bins LEFT JOIN placed USING (bin) GROUP BY bin, lower_edge, upper_edge
