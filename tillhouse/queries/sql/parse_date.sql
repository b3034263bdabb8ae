SELECT src_ord, date_achat, moment FROM {{shared/typed_purchases}}
