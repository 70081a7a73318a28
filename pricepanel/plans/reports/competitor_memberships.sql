WITH scope AS (
    SELECT outlet_id, family, subfamily, count(*) AS copies
    FROM outlet_groups
    WHERE lower(rtrim(department, ' ')) = 'lima' AND lower(rtrim(subfamily, ' ')) <> 'sanna'
    GROUP BY ALL
)
SELECT outlet_id, family, subfamily, false AS whole_family, copies FROM scope
UNION ALL
SELECT outlet_id, family,
       if(lower(rtrim(family, ' ')) = 'cadena', 'Resto Farmacias', 'Resto Clínicas'), true, copies
FROM scope WHERE family IS NOT NULL
