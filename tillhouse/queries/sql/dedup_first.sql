SELECT * FROM {{normalize_types}}
WHERE id_achat IS NOT NULL
QUALIFY src_ord = min(src_ord) OVER (PARTITION BY id_achat)
