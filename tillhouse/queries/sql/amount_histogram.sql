SELECT bin,
       lo + (bin - 1) * (hi - lo) / 50 AS bin_start,
       lo + bin * (hi - lo) / 50 AS bin_end,
       count(*) AS nb_achats
FROM (
    SELECT min(montant) OVER () AS lo, max(montant) OVER () AS hi,
           CASE WHEN lo = hi THEN 1
                ELSE least(50, 1 + floor(50 * (montant - lo) / (hi - lo))) END::INT AS bin
    FROM achats
)
GROUP BY bin, lo, hi
