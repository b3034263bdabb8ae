-- Typed purchases with the first rule that they break, and the first valid row of their key.
WITH typed AS (
    SELECT *, purchase IS NULL OR customer IS NULL OR amount IS NULL OR day_text IS NULL AS lacking
    FROM {{shared/typed_purchases}}
), cutoff AS (
    SELECT 2 * quantile_cont(amount, 0.99) FROM typed WHERE NOT lacking AND amount >= 0
)
SELECT *, min(src_ord) FILTER (broken IS NULL) OVER (PARTITION BY purchase) AS first_ord
FROM (
    SELECT *,
           CASE WHEN lacking THEN 'missing'
                WHEN amount < 0 THEN 'negative'
                WHEN amount > (FROM cutoff) THEN 'outlier'
                WHEN moment IS NULL THEN 'bad_date'
                WHEN moment > TIMESTAMP '2025-03-15 12:00:00' THEN 'future'
                WHEN moment < TIMESTAMP '2015-03-18 12:00:00' THEN 'too_old' END AS broken
    FROM typed
)
