WITH RECURSIVE mentions AS (
    SELECT DISTINCT nullif(regexp_replace(customer_id, '${padding}', '', 'g'), '') AS account,
        regexp_replace(customer_unique_id, '${padding}', '', 'g') AS person
    FROM stg_customers
    WHERE person <> ''
), reach(person, other) AS (
    SELECT person, person FROM mentions
    UNION
    SELECT reach.person, b.person
    FROM reach JOIN mentions a ON a.person = reach.other JOIN mentions b USING (account)
), people AS (
    SELECT person, min(other) AS cluster_id FROM reach GROUP BY person
)
SELECT person AS customer_unique_id, cluster_id, cluster_size, cluster_customer_ids
FROM people
JOIN (
    SELECT cluster_id, count(DISTINCT person) AS cluster_size,
        count(DISTINCT account) AS cluster_customer_ids
    FROM people JOIN mentions USING (person)
    GROUP BY cluster_id
) USING (cluster_id)
