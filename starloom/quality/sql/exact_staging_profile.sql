-- needs: staged_values
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(raw) AS null_count,
    count(*) FILTER (trimmed = '') AS blank_count, max(length(raw))::INT AS max_length,
    count(DISTINCT raw) AS distinct_values
FROM staged_values
GROUP BY ALL
