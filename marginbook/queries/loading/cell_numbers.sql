-- The number in every distinct cell that holds a plain, finite decimal.
SELECT cell, number
FROM (
    SELECT cell, TRY_CAST(regexp_replace(cell, '[ \t\n\v\f\r]', '', 'g') AS DOUBLE) AS number
    FROM (
        SELECT hours AS cell FROM timesheet
        UNION SELECT unnest([contract_price, purchase_cost]) FROM gs_register
        UNION SELECT unnest([contract_price, purchase_cost]) FROM iss_register
    )
    WHERE regexp_full_match(cell, '[ \t\n\v\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\v\f\r]*')
)
WHERE isfinite(number)
