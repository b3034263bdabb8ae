SELECT * FROM {{cleaning_report}}
