-- The vocabulary of the descriptions, most frequent word first.
WITH split_texts AS (
    SELECT claim_id, regexp_extract_all(loss_description, '[A-Za-z]+') AS parts FROM claims
), words AS (
    SELECT * FROM (
        SELECT claim_id, lower(unnest(parts)) AS term, generate_subscripts(parts, 1) AS place FROM split_texts
    ) WHERE term NOT IN (SELECT term FROM lexicon WHERE is_stop)
)
SELECT term, count(*) AS n_occurrences, count(DISTINCT claim_id) AS n_documents,
       1000 * count(*) / (SELECT count(DISTINCT claim_id) FROM words) AS per_thousand,
       row_number() OVER (ORDER BY count(*) DESC, term) AS position
FROM words GROUP BY term
