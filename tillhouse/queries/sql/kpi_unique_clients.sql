SELECT nb_clients_uniques FROM {{kpis}}
