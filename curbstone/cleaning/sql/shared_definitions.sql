-- Tables that the other statements build on, over views named after the input tables.
WITH
parsed_rows AS NOT MATERIALIZED (
    SELECT
        *,
        try_strptime(regexp_extract(issue_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'), '%m/%d/%Y') AS issued,
        CASE WHEN year(issued) > 0 THEN issued::DATE END AS issue_day,
        year(issue_day)::INT AS year,
        month(issue_day)::INT AS month,
        strftime(issue_day, '%a') AS day_of_week,
        CASE WHEN regexp_full_match(violation_time, '(0[1-9]|1[0-2])[0-5][0-9][AaPp][Mm]?')
            THEN hour(try_strptime(upper(left(violation_time, 5)) || 'M', '%I%M%p'))::INT
        END AS violation_hour,
        CASE WHEN vehicle_expiration_date BETWEEN 10000000 AND 99999999
            THEN try_strptime(vehicle_expiration_date::VARCHAR, '%Y%m%d')::DATE
        END AS expiry,
        CASE
            WHEN violation_county IN ('STX', 'NULL', '108', 'P', 'A', 'F', 'RICHM', 'ABX') THEN NULL
            WHEN violation_county IN ('King', 'Kings', 'kings', 'KINGS', 'KING', 'Ks', 'K F') THEN 'K'
            WHEN violation_county IN ('Qns', 'QN', 'QNS', 'Qunees') THEN 'Q'
            WHEN violation_county IN ('Bronx', 'BX', 'Bron', 'BK') THEN 'B'
            WHEN violation_county IN ('Rich', 'RICH') THEN 'R'
            WHEN violation_county = 'MN' THEN 'NY'
            ELSE violation_county
        END AS county
    FROM (SELECT * FROM tickets UNION ALL BY NAME SELECT DISTINCT * FROM ticket_feed)
),
parsed AS NOT MATERIALIZED (SELECT * FROM parsed_rows WHERE delivery_id IS NULL),
deliveries AS NOT MATERIALIZED (SELECT * FROM parsed_rows WHERE delivery_id IS NOT NULL),
prepared AS NOT MATERIALIZED (SELECT * FROM parsed WHERE year BETWEEN 2020 AND 2022),
legacy_counties AS (
    SELECT
        violation_county AS spelling,
        (violation_county)
            .replace('King', 'K').replace('kings', 'K').replace('KINGS', 'K')
            .replace('K F', 'K').replace('KING', 'K').replace('Ks', 'K')
            .replace('Qns', 'Q').replace('QN', 'Q').replace('QNS', 'Q').replace('Qunees', 'Q')
            .replace('Bronx', 'B').replace('BX', 'B').replace('Bron', 'B').replace('BK', 'B')
            .replace('Rich', 'R').replace('RICH', 'R')
            .replace('MN', 'NY') AS legacy_county,
        count(*) AS n
    FROM prepared
    WHERE county IS NOT NULL
    GROUP BY violation_county
),
usable AS (
    SELECT summons_number, day_of_week, violation_hour, issuer_precinct, issuing_agency, violation_code, county
    FROM prepared
    WHERE county IS NOT NULL AND violation_hour IS NOT NULL AND issuer_precinct IS NOT NULL
        AND issuing_agency IS NOT NULL AND violation_code IS NOT NULL
),
targets AS (
    SELECT county, count(*) AS n, (row_number() OVER (ORDER BY count(*) DESC, county) - 1)::INT AS target
    FROM usable GROUP BY county
),
feature_sums AS (
    SELECT county, feature, sum(amount) AS amount
    FROM (
        SELECT
            county,
            unnest(['day_of_week=' || day_of_week, 'issuing_agency=' || issuing_agency,
                    'violation_hour', 'issuer_precinct', 'violation_code']) AS feature,
            unnest([1, 1, violation_hour, greatest(issuer_precinct, 0), greatest(violation_code, 0)]) AS amount
        FROM usable
    )
    GROUP BY ALL
),
bayes AS (
    SELECT
        county,
        feature,
        ln((n + 1) / (SELECT sum(n + 1) FROM targets)) AS log_prior,
        ln((coalesce(amount, 0) + 1) / sum(coalesce(amount, 0) + 1) OVER (PARTITION BY county)) AS log_weight
    FROM (SELECT county, n, unnest((SELECT list(DISTINCT feature) FROM feature_sums)) AS feature FROM targets)
    LEFT JOIN feature_sums USING (county, feature)
),
complete AS (
    SELECT *
    FROM (
        SELECT
            fiscal_year, summons_number, plate_id, registration_state, plate_type, violation_code,
            vehicle_body_type, vehicle_make, issuing_agency, street_code1, street_code2, street_code3,
            vehicle_expiration_date, violation_precinct, issuer_precinct, issuer_code, violation_time,
            violation_county, street_name, law_section::VARCHAR AS law_section, sub_division, vehicle_year,
            feet_from_curb, month, year
        FROM parsed
    )
    WHERE COLUMNS(* EXCLUDE (fiscal_year)) IS NOT NULL
),
encoded AS (
    SELECT
        fiscal_year,
        summons_number,
        [
            summons_number,
            dense_rank() OVER (ORDER BY plates DESC, plate_id) - 1,
            dense_rank() OVER (ORDER BY states DESC, registration_state) - 1,
            dense_rank() OVER (ORDER BY plate_types DESC, plate_type) - 1,
            violation_code,
            dense_rank() OVER (ORDER BY bodies DESC, vehicle_body_type) - 1,
            dense_rank() OVER (ORDER BY makes DESC, vehicle_make) - 1,
            dense_rank() OVER (ORDER BY agencies DESC, issuing_agency) - 1,
            street_code1, street_code2, street_code3, vehicle_expiration_date,
            violation_precinct, issuer_precinct, issuer_code,
            dense_rank() OVER (ORDER BY times DESC, violation_time) - 1,
            dense_rank() OVER (ORDER BY counties DESC, violation_county) - 1,
            dense_rank() OVER (ORDER BY streets DESC, street_name) - 1,
            dense_rank() OVER (ORDER BY sections DESC, law_section) - 1,
            dense_rank() OVER (ORDER BY divisions DESC, sub_division) - 1,
            vehicle_year, feet_from_curb, month, year
        ]::DOUBLE[] AS features
    FROM (
        SELECT
            *,
            count(*) OVER (PARTITION BY plate_id) AS plates,
            count(*) OVER (PARTITION BY registration_state) AS states,
            count(*) OVER (PARTITION BY plate_type) AS plate_types,
            count(*) OVER (PARTITION BY vehicle_body_type) AS bodies,
            count(*) OVER (PARTITION BY vehicle_make) AS makes,
            count(*) OVER (PARTITION BY issuing_agency) AS agencies,
            count(*) OVER (PARTITION BY violation_time) AS times,
            count(*) OVER (PARTITION BY violation_county) AS counties,
            count(*) OVER (PARTITION BY street_name) AS streets,
            count(*) OVER (PARTITION BY law_section) AS sections,
            count(*) OVER (PARTITION BY sub_division) AS divisions
        FROM complete
    )
),
calendar AS (
    SELECT DISTINCT try_cast(public_holiday AS DATE) AS holiday
    FROM holidays
    WHERE regexp_full_match(public_holiday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND holiday IS NOT NULL
),
split_lines AS (
    SELECT
        *,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        [
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM (SELECT * REPLACE (if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS line_text)
          FROM extract_lines)
    WHERE trim(line_text, ' ') <> ''
),
data_lines AS (
    SELECT
        line.*,
        try_cast(regexp_extract(file_name, '_fy([0-9]{4})', 1) AS INT) AS fiscal_year,
        [replace(lower(trim(field, ' ')), ' ', '_') FOR field IN header.fields] AS names,
        [nullif(field, '') FOR field IN line.fields] AS texts,
        [
            CASE WHEN regexp_full_match(field, ' *[+-]?[0-9]+ *') THEN try_cast(field AS BIGINT) END
            FOR field IN line.fields
        ] AS bigints,
        [try_cast(number AS INT) FOR number IN bigints] AS ints
    FROM split_lines AS line JOIN split_lines AS header USING (file_name)
    WHERE header.is_header AND NOT line.is_header
),
loaded AS (
    SELECT
        file_name,
        line_no,
        bigints[list_position(names, 'summons_number')] AS summons_number,
        texts[list_position(names, 'plate_id')] AS plate_id,
        texts[list_position(names, 'registration_state')] AS registration_state,
        texts[list_position(names, 'plate_type')] AS plate_type,
        texts[list_position(names, 'issue_date')] AS issue_date,
        ints[list_position(names, 'violation_code')] AS violation_code,
        texts[list_position(names, 'vehicle_body_type')] AS vehicle_body_type,
        texts[list_position(names, 'vehicle_make')] AS vehicle_make,
        texts[list_position(names, 'issuing_agency')] AS issuing_agency,
        ints[list_position(names, 'street_code1')] AS street_code1,
        ints[list_position(names, 'street_code2')] AS street_code2,
        ints[list_position(names, 'street_code3')] AS street_code3,
        bigints[list_position(names, 'vehicle_expiration_date')] AS vehicle_expiration_date,
        ints[list_position(names, 'violation_precinct')] AS violation_precinct,
        ints[list_position(names, 'issuer_precinct')] AS issuer_precinct,
        ints[list_position(names, 'issuer_code')] AS issuer_code,
        texts[list_position(names, 'violation_time')] AS violation_time,
        texts[list_position(names, 'violation_county')] AS violation_county,
        texts[list_position(names, 'street_name')] AS street_name,
        ints[list_position(names, 'law_section')] AS law_section,
        texts[list_position(names, 'sub_division')] AS sub_division,
        ints[list_position(names, 'vehicle_year')] AS vehicle_year,
        ints[list_position(names, 'feet_from_curb')] AS feet_from_curb,
        texts[list_position(names, 'violation_description')] AS violation_description,
        fiscal_year
    FROM data_lines
)
