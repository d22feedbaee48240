-- The region of each of the 27 states.
SELECT region, unnest(string_split(states, ' ')) AS state
FROM (VALUES
    ('norte', 'AC AM AP PA RO RR TO'),
    ('nordeste', 'AL BA CE MA PB PE PI RN SE'),
    ('centro_oeste', 'DF GO MS MT'),
    ('sudeste', 'ES MG RJ SP'),
    ('sul', 'PR RS SC')
) AS regions(region, states)
