SELECT src_ord, date_inscription, strftime(moment, '%Y-%m-%d') AS jour
FROM {{shared/typed_customers}}
