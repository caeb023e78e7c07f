SELECT summons_number, fiscal_year, features
FROM encoded
