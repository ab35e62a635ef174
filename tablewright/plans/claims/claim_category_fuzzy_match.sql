-- Each spelling of commercial or residential, with its scores and its category.
WITH RECURSIVE spellings AS (
    SELECT comm_or_res, count(*) AS n_claims, list_sort(list_distinct(
        regexp_extract_all(lower(regexp_replace(comm_or_res, '[^[:ascii:]]', '', 'g')), '[a-z0-9_]+')
    )) AS tokens
    FROM claims WHERE comm_or_res IS NOT NULL GROUP BY comm_or_res
), pairs AS (
    SELECT *, array_to_string(tokens, ' ') AS joined, unnest(['residential', 'commercial']) AS target FROM spellings
), walks(comm_or_res, target, place, rest, matched) AS (
    -- Every way to match or skip the target's letters, each at its earliest place in what is left of the value.
    SELECT comm_or_res, target, 1, coalesce(joined, ''), 0 FROM pairs
    UNION
    SELECT comm_or_res, target, place + 1, if(takes, rest[strpos(rest, target[place]) + 1:], rest), matched + takes::INTEGER
    FROM (SELECT *, unnest([true, false]) AS takes FROM walks)
    WHERE place <= length(target) AND (NOT takes OR contains(rest, target[place]))
), scores AS (
    SELECT comm_or_res, n_claims, target, CASE WHEN list_contains(tokens, target) THEN 100
        ELSE round_even(200 * longest / (coalesce(length(joined), 0) + length(target)), 0) END::INTEGER AS score
    FROM pairs JOIN (SELECT comm_or_res, target, max(matched) AS longest FROM walks GROUP BY ALL) USING (comm_or_res, target)
), categories AS (
    SELECT comm_or_res, n_claims,
           max(score) FILTER (target = 'residential') AS residential_score,
           max(score) FILTER (target = 'commercial') AS commercial_score,
           CASE WHEN (residential_score > 60) = (commercial_score > 60) THEN 'Other'
                WHEN residential_score > 60 THEN 'Residential' ELSE 'Commercial' END AS category
    FROM scores GROUP BY comm_or_res, n_claims
)
SELECT * FROM categories
