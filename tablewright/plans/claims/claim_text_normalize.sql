-- Each description as cleaned words.
WITH lowered AS (
    SELECT claim_id, regexp_extract_all(
        translate(loss_description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z'']+|[^a-z'']+'
    ) AS parts
    FROM claims
), expanded AS (
    SELECT claim_id, string_agg(coalesce(expansion, piece), '' ORDER BY place) AS full_text
    FROM (SELECT claim_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place FROM lowered)
    LEFT JOIN (SELECT * FROM lexicon WHERE regexp_full_match(term, '[a-z'']+')) ON term = piece
    GROUP BY claim_id
), split_texts AS (
    SELECT claim_id, regexp_extract_all(regexp_replace(full_text, '[0-9]', '', 'g'), '[a-z]+') AS parts FROM expanded
), shortened AS (
    SELECT claim_id, place, array_to_string(
        [word[i] FOR i IN range(1, length(word) + 1) IF i < 3 OR word[i] <> word[i - 1] OR word[i] <> word[i - 2]], ''
    ) AS short_word
    FROM (SELECT claim_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM split_texts)
    WHERE word NOT IN (SELECT term FROM lexicon WHERE is_stop)
), words AS (
    SELECT claim_id, place, coalesce(base_form, short_word) AS word FROM shortened LEFT JOIN lexicon ON term = short_word
)
SELECT claim_id, string_agg(word, ' ' ORDER BY place) AS clean_text, count(*)::INTEGER AS n_words
FROM words GROUP BY claim_id
