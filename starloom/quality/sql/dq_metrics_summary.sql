WITH latest AS (
    SELECT run_id, file_name, report_no, try_cast(report_json AS JSON) AS parsed,
        CASE WHEN json_type(parsed, '$.counts') = 'OBJECT' THEN parsed END AS report
    FROM dq_reports
    QUALIFY row_number() OVER (PARTITION BY run_id, file_name ORDER BY report_no DESC) = 1
), blocks AS (
    SELECT *, (report ->> '$.counts.transformed_rows')::BIGINT AS t,
        (report ->> '$.counts.loaded_rows')::BIGINT AS loaded_rows,
        [report -> '$.transformed_checks.duplicate_business_keys'] AS duplicate_entries,
        report -> '$.transformed_checks.null_required.*' AS null_entries,
        report -> '$.transformed_checks.empty_required.*' AS empty_entries,
        (report -> '$.transformed_checks.domain_violations.*')
            || (report -> '$.transformed_checks.range_violations.*') AS rule_entries,
        report -> '$.extra_metrics.*' AS extra_entries
    FROM latest
), numbers AS (
    SELECT run_id, file_name, report_no, report, t, loaded_rows,
        [entry::DOUBLE FOR entry IN COLUMNS('_entries$') IF json_type(entry) IN
            ('UBIGINT', 'BIGINT', 'DOUBLE') AND try_cast(entry AS DOUBLE) >= 0]
    FROM blocks
), shares AS (
    SELECT *,
        1 - list_sum(rule_entries) / nullif(t * len(rule_entries), 0) AS validity_pct,
        1 - list_sum(null_entries || empty_entries) / nullif(t * len(null_entries), 0)
            AS completeness_pct,
        if(list_sum(extra_entries) > 0, greatest(0, t - list_sum(extra_entries)),
            least(t, loaded_rows)) / nullif(t, 0) AS consistency_pct,
        1 - duplicate_entries[1] / nullif(t, 0) AS uniqueness_pct
    FROM numbers
)
SELECT run_id, file_name, report_no, report ->> 'job_name' AS job_name,
    report ->> 'loaded_table_name' AS table_name,
    CASE
        WHEN contains(job_name, 'dim_') THEN 'dimension'
        WHEN contains(job_name, 'fact_') THEN 'fact'
        WHEN report IS NOT NULL THEN 'unknown'
    END AS table_type,
    (report ->> '$.counts.source_rows')::BIGINT AS source_rows, t AS transformed_rows, loaded_rows,
    (100 * COLUMNS('_pct$'))::DECIMAL(28, 10)::DECIMAL(9, 2),
    if(report IS NULL, 'UNREADABLE', report ->> 'status') AS status
FROM shares
