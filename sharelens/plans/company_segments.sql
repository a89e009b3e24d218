WITH {{typed}}
SELECT r.company,
       CASE WHEN lower(trim(r.company, {{ws}})) = 'own' THEN 'focal'
            WHEN lower(trim(r.company, {{ws}})) = 'chain' THEN 'chain' ELSE 'other' END AS segment,
       count(*) AS lines,
       CAST(sum(CAST(coalesce(CASE WHEN regexp_full_match(trim(r.revenue, {{ws}}), {{number}})
                THEN TRY_CAST(trim(r.revenue, {{ws}}) AS DECIMAL(23,9)) END, 0) AS DECIMAL(23,9))) AS DECIMAL(38,9)) AS revenue
FROM sale_records r
GROUP BY r.company
