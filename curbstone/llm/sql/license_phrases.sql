WITH
split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split),
labelled AS (
    SELECT
        doc_id,
        place,
        [word, lead(word) OVER onward, lead(word, 2) OVER onward] AS three,
        CASE
            WHEN three[1:2] = ['cc', 'by'] THEN 'cc-by'
            WHEN three = ['general', 'public', 'license'] THEN 'gpl'
            WHEN three = ['all', 'rights', 'reserved'] THEN 'reserved'
        END AS label
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
)
SELECT
    doc_id,
    count(place) AS n_words,
    count(label) AS n_base,
    min(place) FILTER (label IS NOT NULL) AS first_word,
    max(place) FILTER (label IS NOT NULL) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN labelled USING (doc_id)
GROUP BY doc_id
