-- Typed customers with the first rule that they break, and the first valid row of their key.
SELECT *, min(src_ord) FILTER (broken IS NULL) OVER (PARTITION BY customer) AS first_ord
FROM (
    SELECT *,
           CASE WHEN customer IS NULL OR name IS NULL OR address IS NULL OR day_text IS NULL
                     THEN 'missing'
                WHEN address NOT LIKE '%@%' THEN 'bad_email'
                WHEN moment IS NULL THEN 'bad_date'
                WHEN moment > TIMESTAMP '2025-03-15 12:00:00' THEN 'future' END AS broken
    FROM {{shared/typed_customers}}
)
