-- uses: raw
SELECT source_file, COUNT(*) AS raw_rows, COUNT(*) FILTER (WHERE NOT in_month) AS out_of_month,
       COUNT(*) FILTER (WHERE in_month AND NOT valid) AS bad_values, COUNT(*) FILTER (WHERE in_month AND valid) AS kept
FROM classified GROUP BY source_file ORDER BY source_file
