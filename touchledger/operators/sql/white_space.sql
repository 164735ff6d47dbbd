-- The characters that stripping removes.
SELECT string_agg(chr(code::INTEGER), '') AS characters
FROM range(1, 12289) AS codes(code)
WHERE regexp_matches(chr(code::INTEGER), '[\pZ\t-\r\x1c-\x1f\x85]')
