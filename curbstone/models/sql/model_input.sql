SELECT usable.* RENAME (county AS violation_county), target
FROM usable JOIN targets ON usable.county = targets.county
