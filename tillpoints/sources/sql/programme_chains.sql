-- The chains of the default programme.
SELECT * FROM (VALUES ('ALPHA', '01', 1), ('BETA', '02', 2)) AS c(chain_name, chain_code, chain_key)
