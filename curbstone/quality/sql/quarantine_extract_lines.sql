SELECT
    file_name,
    line_no,
    CASE
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN list_count([
            summons_number, violation_code, street_code1, street_code2, street_code3, vehicle_expiration_date,
            violation_precinct, issuer_precinct, issuer_code, law_section, vehicle_year, feet_from_curb
        ]) < list_count([
            texts[list_position(names, name)]
            FOR name IN [
                'summons_number', 'violation_code', 'street_code1', 'street_code2', 'street_code3',
                'vehicle_expiration_date', 'violation_precinct', 'issuer_precinct', 'issuer_code',
                'law_section', 'vehicle_year', 'feet_from_curb'
            ]
        ]) THEN 'bad_integer'
        WHEN summons_number IS NULL THEN 'no_summons'
        WHEN coalesce(
            year(try_strptime(regexp_extract(issue_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'), '%m/%d/%Y')), 0
        ) = 0 THEN 'bad_date'
    END AS reason,
    line_text
FROM data_lines JOIN loaded USING (file_name, line_no)
WHERE reason IS NOT NULL
