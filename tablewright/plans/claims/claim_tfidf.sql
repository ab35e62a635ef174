-- Unit-length TF-IDF weights, with document frequencies from the learning period.
WITH counts AS (
    SELECT claim_id, loss_year_mo, term, count(*) AS tf
    FROM (SELECT *, unnest(regexp_extract_all(lower(loss_description), '[\pL\pN_]{2,}')) AS term FROM claims)
    GROUP BY ALL
), corpus AS (
    SELECT count(loss_description) AS n FROM claims WHERE loss_year_mo < 201701
), idfs AS (
    SELECT term, ln((1 + (SELECT n FROM corpus)) / (1 + count(*))) + 1 AS idf
    FROM counts WHERE loss_year_mo < 201701 GROUP BY term
)
SELECT claim_id, term, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY claim_id)) AS weight
FROM counts JOIN idfs USING (term)
