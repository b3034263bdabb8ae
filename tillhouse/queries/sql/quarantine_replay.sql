WITH retried AS (
    SELECT 'clients' AS dataset, src_ord, customer AS row_key, day_text, first_ord
    FROM {{shared/screened_customers}} WHERE broken = 'bad_date'
    UNION ALL
    SELECT 'achats', src_ord, purchase, day_text, first_ord
    FROM {{shared/screened_purchases}} WHERE broken = 'bad_date'
), dated AS (
    SELECT *,
           CASE WHEN contains(day_text, '0000') THEN NULL
                WHEN regexp_full_match(day_text, '\d\d/\d\d/\d{4}')
                    THEN try_strptime(day_text, '%d/%m/%Y')
                WHEN regexp_full_match(day_text, '\d{4}/\d\d/\d\d')
                    THEN try_strptime(day_text, '%Y/%m/%d') END AS moment,
           CASE WHEN moment IS NULL THEN 'bad_date'
                WHEN moment > TIMESTAMP '2025-03-15 12:00:00' THEN 'future'
                WHEN moment < TIMESTAMP '2015-03-18 12:00:00' AND dataset = 'achats'
                    THEN 'too_old' END AS broken
    FROM retried
)
SELECT dataset, src_ord, row_key, moment::DATE AS date,
       coalesce(broken, CASE
           WHEN src_ord > least(first_ord, min(src_ord) FILTER (broken IS NULL)
                                           OVER (PARTITION BY dataset, row_key)) THEN 'duplicate'
           WHEN first_ord IS NOT NULL THEN 'replaced'
           ELSE 'inserted' END) AS outcome
FROM dated
