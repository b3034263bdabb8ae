SELECT * FROM {{agg_jour}}
