SELECT rang, pays, ca_total FROM {{country_report}}
