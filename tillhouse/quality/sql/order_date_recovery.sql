WITH texts AS (
    SELECT sys_imported_from, order_date AS raw_date, count(*) AS n_rows,
        regexp_extract_all(order_date, '\d+') AS runs
    FROM bronze_sales
    WHERE NOT regexp_full_match(order_date, '\d{4}-\d{2}-\d{2};*')
    GROUP BY ALL
), readings AS (
    SELECT *, list_distinct([
        try(make_date(r[1]::INTEGER, r[2]::INTEGER, r[3]::INTEGER))
        FOR r IN CASE
            WHEN length(runs[1]) = 4 THEN [[runs[1], runs[2], runs[3]]]
            WHEN length(runs[3]) = 4 THEN [[runs[3], runs[2], runs[1]], [runs[3], runs[1], runs[2]]]
            ELSE []
        END
        IF r[1] BETWEEN '1900' AND '2099' AND length(r[2]) <= 2 AND length(r[3]) <= 2
    ]) AS dates
    FROM texts
)
SELECT sys_imported_from, raw_date, n_rows,
    ['unreadable', 'recovered', 'ambiguous'][len(dates) + 1] AS verdict,
    if(len(dates) = 1, dates[1], NULL) AS recovered_date
FROM readings
