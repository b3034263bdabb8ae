SELECT id_client,
       row_number() OVER ranking AS rang,
       ca_total,
       sum(ca_total) OVER ranking AS ca_cumule,
       100 * ca_cumule / nullif(sum(ca_total) OVER (), 0) AS share_cumule_pct
FROM (SELECT id_client, sum(montant) AS ca_total FROM achats GROUP BY id_client)
WINDOW ranking AS (ORDER BY round(ca_total, 2) DESC, id_client)
