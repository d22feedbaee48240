-- needs: staged_values
WITH tried AS (
    SELECT table_name, column_name, raw, regexp_extract(trimmed, '^${number}$') AS digits,
        CASE
            WHEN regexp_matches(column_name, '(date|timestamp|_at)$')
                THEN try_cast(regexp_extract(trimmed, '^${time}$') AS TIMESTAMP) IS NOT NULL
            WHEN regexp_matches(column_name, '(item_id|sequential|ments|score|length|lenght|qty)$')
                THEN try_cast(try_cast(digits AS DECIMAL(18, 0)) AS INT) IS NOT NULL
            WHEN regexp_matches(column_name, '(price|value|_g|_cm)$')
                THEN try_cast(digits AS DECIMAL(10, 2)) IS NOT NULL
            WHEN regexp_matches(column_name, '(lat|lng)$')
                THEN try_cast(digits AS DECIMAL(12, 8)) IS NOT NULL
        END AS converts
    FROM staged_values
), commonest AS (
    SELECT table_name, column_name, raw AS top_lost_value, count(*) AS copies
    FROM tried
    WHERE NOT converts AND raw IS NOT NULL
    GROUP BY table_name, column_name, raw
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY copies DESC, raw) = 1
)
SELECT table_name, column_name, count(*) AS total_rows, count(*) - count(raw) AS null_rows,
    count(*) FILTER (converts) AS converted_rows, count(raw) FILTER (NOT converts) AS lost_rows,
    top_lost_value, coalesce(copies, 0) AS top_lost_rows
FROM tried LEFT JOIN commonest USING (table_name, column_name)
WHERE converts IS NOT NULL
GROUP BY ALL
