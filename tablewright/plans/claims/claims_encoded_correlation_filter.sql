-- Pearson's r for every pair of encoded features, from their sums, and each feature's strong earlier partners.
WITH numbers AS (
    SELECT claim_id, unnest([1, 2, 3, 4]) AS position,
           unnest([note_count, photo_count, job_count, claim_count])::DOUBLE AS x
    FROM claims
), cells AS (
    SELECT claim_id, unnest([1, 2, 3, 4, 5, 6]) AS place,
           unnest(['city', 'state_code', 'zip', 'division_name', 'display_name', 'comm_or_res']) AS name,
           unnest([city, state_code, zip, division_name, display_name, comm_or_res]) AS level
    FROM claims
), ones AS (
    SELECT claim_id, name || '_' || level AS feature, 4 + dense_rank() OVER (ORDER BY place, level) AS position
    FROM cells WHERE level IS NOT NULL
), indicators AS (
    SELECT feature, position, count(*)::DOUBLE AS k, (SELECT count(*) FROM claims) AS n FROM ones GROUP BY feature, position
), meetings AS (
    SELECT a.position AS earlier, b.position AS later, count(*) AS together
    FROM ones a JOIN ones b USING (claim_id) GROUP BY ALL
), moments AS (
    SELECT position, count(x) AS n, avg(x) AS mean, stddev_pop(x) AS deviation FROM numbers GROUP BY position
), pairs AS (
    SELECT a.position AS earlier, b.position AS later, corr(a.x, b.x) AS r
    FROM numbers a JOIN numbers b USING (claim_id) WHERE a.position < b.position GROUP BY ALL
    UNION ALL
    SELECT a.position, b.position, sum(x - mean) / deviation / nullif(sqrt(count(x) * (n - count(x))), 0)
    FROM numbers a JOIN moments USING (position) JOIN ones b USING (claim_id) GROUP BY a.position, b.position, n, deviation
    UNION ALL
    SELECT a.position, b.position, (a.n * coalesce(together, 0) - a.k * b.k) / sqrt(a.k * (a.n - a.k) * b.k * (a.n - b.k))
    FROM indicators a JOIN indicators b ON a.position < b.position
    LEFT JOIN meetings ON earlier = a.position AND later = b.position
), features AS (
    SELECT unnest(['note_count', 'photo_count', 'job_count', 'claim_count']) AS feature, unnest([1, 2, 3, 4]) AS position
    UNION ALL
    SELECT feature, position FROM indicators
), strong AS (
    SELECT later, earlier, feature AS name, r FROM pairs JOIN features ON position = earlier WHERE isfinite(r) AND abs(r) >= 0.8
)
SELECT feature, position, count(r) AS n_partners, count(r) > 0 AS dropped,
       arg_min(name, earlier) AS partner, arg_min(r, earlier) AS correlation
FROM features LEFT JOIN strong ON later = position
GROUP BY feature, position
