-- needs: reconcile_geolocation
WITH points AS (
    SELECT *, count(*) OVER (PARTITION BY prefix, town, code) AS votes
    FROM reconcile_geolocation AS g(prefix, latitude, longitude, town, code)
    WHERE regexp_replace(prefix, '${padding}', '', 'g') <> ''
        AND latitude BETWEEN -34 AND 6 AND longitude BETWEEN -74 AND -34
)
SELECT prefix AS zip_code_prefix, count(*) AS point_count,
    median(latitude::DOUBLE) AS lat, median(longitude::DOUBLE) AS lng,
    first(town ORDER BY votes DESC, town, code) AS city,
    first(code ORDER BY votes DESC, town, code) AS state
FROM points
GROUP BY prefix
