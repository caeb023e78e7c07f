WITH
cells AS (
    SELECT file_name, is_header, generate_subscripts(fields, 1)::INT AS ordinal, trim(unnest(fields), ' ') AS text
    FROM split_lines
),
observed AS (
    SELECT
        file_name,
        ordinal,
        count(*) AS filled,
        bool_and(regexp_full_match(text, '[+-]?[0-9]+')) AS whole,
        CASE
            WHEN whole AND count(try_cast(text AS INT)) = filled THEN 'int'
            WHEN whole AND count(try_cast(text AS BIGINT)) = filled THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?([Ee][+-]?[0-9]+)?')) THEN 'double'
        END AS number_type
    FROM cells
    WHERE NOT is_header AND text <> ''
    GROUP BY file_name, ordinal
),
first_header AS (
    SELECT ordinal, text AS expected FROM cells
    WHERE is_header AND file_name = (SELECT min(file_name) FROM extract_lines)
)
SELECT
    file_name,
    ordinal,
    text AS header,
    coalesce(number_type, 'string') AS inferred_type,
    coalesce(filled, 0) AS filled,
    coalesce(lower(text) = lower(expected), false) AS aligned
FROM cells LEFT JOIN observed USING (file_name, ordinal) LEFT JOIN first_header USING (ordinal)
WHERE is_header
