-- needs: referenced_days
SELECT strftime(full_date, '%Y%m%d') AS surrogate_key,
    strftime(full_date, '%Y%m%d')::INT AS natural_key, full_date,
    day(full_date)::INT AS day, month(full_date)::INT AS month,
    quarter(full_date)::INT AS quarter, year(full_date)::INT AS year,
    isodow(full_date)::INT AS day_of_week, week(full_date)::INT AS week_of_year,
    isodow(full_date) IN (6, 7) AS is_weekend
FROM referenced_days
WHERE full_date IS NOT NULL
