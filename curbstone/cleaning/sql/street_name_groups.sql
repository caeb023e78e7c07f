WITH RECURSIVE
sightings AS (
    SELECT street_name, street_code1 AS code, count(*) AS n
    FROM tickets
    WHERE street_code1 > 0 AND trim(street_name, ' ') <> ''
    GROUP BY ALL
),
ties AS (SELECT DISTINCT code, min(code) OVER (PARTITION BY street_name) AS other FROM sightings),
links AS (SELECT code, other FROM ties UNION SELECT other, code FROM ties),
reached(code, origin) AS (
    SELECT code, code FROM sightings
    UNION
    SELECT other, origin FROM reached JOIN links USING (code) WHERE origin < other
),
members AS (
    SELECT street_name, sum(n)::BIGINT AS n, min(road) AS road
    FROM sightings JOIN (SELECT code, min(origin) AS road FROM reached GROUP BY code) USING (code)
    GROUP BY street_name
)
SELECT
    street_name,
    n,
    first_value(street_name) OVER (PARTITION BY road ORDER BY n DESC, street_name) AS group_name,
    count(*) OVER (PARTITION BY road) AS group_size,
    sum(n) OVER (PARTITION BY road)::BIGINT AS group_n
FROM members
