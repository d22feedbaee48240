-- The quality reports of all seven tables.
-- needs: report_inputs, fact_sale_item
-- inline
WITH cells AS (
    SELECT table_name, side, column_name, required ->> column_name AS cell
    FROM (SELECT *, unnest(json_keys(required)) AS column_name FROM report_inputs)
), lines(table_name, side, check_name, column_name, measured) AS (
    SELECT table_name, side, 'rows', '*', count(*) FROM report_inputs GROUP BY ALL
    UNION ALL SELECT table_name, side, 'duplicate_business_keys', '*',
        count(*) - count(DISTINCT key) FROM report_inputs GROUP BY ALL
    UNION ALL SELECT table_name, side, 'null_required', column_name, count(*) - count(cell)
        FROM cells GROUP BY ALL
    UNION ALL SELECT table_name, side, 'empty_required', column_name,
        count(*) FILTER (regexp_replace(cell, '${padding}', '', 'g') = '') FROM cells GROUP BY ALL
    UNION ALL SELECT table_name, side, check_name, column_name, count(*) FILTER (broken)
        FROM (SELECT table_name, side, unnest(rules, recursive := true) FROM report_inputs)
        GROUP BY ALL
    UNION ALL SELECT table_name, 'loaded', 'rows', '*', count(*) FROM report_inputs
        WHERE side = 'transformed' AND table_name <> 'fact_sale_item' GROUP BY ALL
    UNION ALL SELECT 'fact_sale_item', 'loaded', 'rows', '*', count(*) FROM fact_sale_item
), verdicts AS (
    SELECT table_name,
        count(DISTINCT measured) FILTER (check_name = 'rows') > 1
        OR sum(measured) FILTER (
            check_name IN ('null_required', 'empty_required', 'duplicate_business_keys')
        ) > 0 AS warns
    FROM lines
    WHERE side <> 'source'
    GROUP BY table_name
)
SELECT lines.*, if(warns, 'WARNING', 'OK') AS status FROM lines JOIN verdicts USING (table_name)
