-- uses: exported_records
SELECT * FROM exported_records
