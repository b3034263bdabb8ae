"""A test dataset small enough to verify by hand. All customers are fictional."""

from datetime import date, datetime

from tests.support import create_df
from tillhouse.schemas import CUSTOMERS, PURCHASES
from tillhouse.sources.layer import Layer

AS_OF = datetime(2025, 3, 15, 12)

FILES = {
    "clients.csv": """id_client,nom,email,date_inscription,pays
1,Ada,ada@example.com,2024-01-10,France
1,Ada again,ada2@example.com,2024-01-11,Spain
2,Bo,bo.example.com,2024-02-01,Italy
2,"Bo ""B"", Jr",@,2024-02-02,Spain
3,Cy,cy@example.com,2024-03-01,NA
4,,di@example.com,2024-03-02,UK
5,Ed,ed@example.com,2025-03-16,UK
6,Flo,flo@example.com,2024-02-30,UK
,Gil,gil@example.com,2024-04-01,UK
""",
    "achats.csv": """id_achat,id_client,date_achat,montant,produit
1,1,2024-12-30,50,Phone
1,1,2024-12-31,999,Laptop
2,2,2025-01-05,100,Laptop
3,1,2025-01-06,0,
4,3,2025-03-01,30,Phone
5,9,2025-03-15,20,Charger
6,1,2025-03-02,-5,Mouse
7,1,2025-03-16,10,Mouse
8,1,2015-03-18,10,Mouse
9,1,oops,10,Mouse
10,1,2025-03-03,,Mouse
""",
}

SILVER_CUSTOMERS = [
    (1, "Ada", "ada@example.com", date(2024, 1, 10), "France", 14),
    (2, 'Bo "B", Jr', "@", date(2024, 2, 2), "Spain", 17),
    (3, "Cy", "cy@example.com", date(2024, 3, 1), None, 18),
]
SILVER_PURCHASES = [
    (1, 1, date(2024, 12, 30), 50.0, "Phone", 2),
    (2, 2, date(2025, 1, 5), 100.0, "Laptop", 4),
    (3, 1, date(2025, 1, 6), 0.0, None, 5),
    (4, 3, date(2025, 3, 1), 30.0, "Phone", 6),
    (5, 9, date(2025, 3, 15), 20.0, "Charger", 7),
]
GOLD_ROW_COUNTS = {
    "fact_achats": 5,
    "kpis": 1,
    "dim_clients": 3,
    "dim_produits": 4,
    "dim_dates": 5,
    "agg_jour": 5,
    "agg_semaine": 4,
    "agg_mois": 3,
    "ca_par_pays": 2,
}


def write_silver(silver: Layer) -> None:
    for dataset, rows in [(CUSTOMERS, SILVER_CUSTOMERS), (PURCHASES, SILVER_PURCHASES)]:
        silver.write(
            dataset.silver_table, create_df(silver.spark, dataset.silver_schema, rows)
        )
