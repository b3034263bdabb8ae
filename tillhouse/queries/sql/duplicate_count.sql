SELECT dataset, nb_duplicates FROM {{cleaning_report}} WHERE dataset = 'achats'
