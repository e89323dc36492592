-- The rows of `texts`, which the including query defines, with raw_date and raw_value typed.
SELECT *,
    CASE WHEN regexp_full_match(raw_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND raw_date NOT LIKE '%/0000'
        THEN try_strptime(raw_date, '%d/%m/%Y')::DATE END AS obs_date,
    CASE WHEN regexp_full_match(raw_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(raw_value AS DOUBLE))
        THEN try_cast(raw_value AS DOUBLE) END AS value
FROM texts
