WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY produit) AS buyers
    FROM (SELECT DISTINCT id_client, produit FROM achats WHERE produit IS NOT NULL)
)
SELECT a.produit AS produit_a, b.produit AS produit_b,
       count(*) AS nb_clients, a.buyers AS nb_clients_a, b.buyers AS nb_clients_b,
       count(*) * (SELECT count(DISTINCT id_client) FROM held) / (a.buyers * b.buyers) AS lift
FROM held a JOIN held b ON a.id_client = b.id_client AND a.produit < b.produit
WHERE a.buyers >= 5 AND b.buyers >= 5
GROUP BY a.produit, b.produit, a.buyers, b.buyers
HAVING count(*) >= 5
