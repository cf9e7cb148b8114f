-- uses: store_versions
SELECT * EXCLUDE (valid_from, valid_to)
FROM store_versions
WHERE valid_from <= '2024-03-15 12:00:00' AND valid_to > '2024-03-15 12:00:00'
