-- The pretrained vectors of each description's words, in text order.
WITH split_texts AS (
    SELECT claim_id, regexp_extract_all(loss_description, '[A-Za-z]+') AS parts FROM claims
), words AS (
    SELECT * FROM (
        SELECT claim_id, lower(unnest(parts)) AS term, generate_subscripts(parts, 1) AS place FROM split_texts
    ) WHERE term NOT IN (SELECT term FROM lexicon WHERE is_stop)
)
SELECT claim_id, coalesce(list(embedding ORDER BY place) FILTER (embedding IS NOT NULL), []) AS vectors,
       (count(*) - count(embedding))::INTEGER AS n_unknown
FROM words LEFT JOIN lexicon USING (term) GROUP BY claim_id
