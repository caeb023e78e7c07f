SELECT spelling, legacy_county AS county, n
FROM legacy_counties
