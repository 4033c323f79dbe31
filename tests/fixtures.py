"""Small hand-made invoice tables (all values invented for the tests) and a loader."""

from decimal import Decimal as D

from ledgerloom.schemas import COST_CENTER_SOURCE, LEASE_ACCOUNTS, LEASE_LINES, PASS_ON_ACCOUNTS, PASS_ON_LINES
from ledgerloom.sources.tables import LandedTables

BATCH = "2023-12.xlsm"

COST_CENTERS = [(1, 10, 5001), (2, 20, 5002), (3, 10, 5999), (4, 30, 5001)]

LEASE_MAP = [
    ("Leie ", "640000", "Leie bil", "1100", "Transport", "Leie", "Ja"),
    ("Adm", "640000", "Leie bil", "1100", "Transport", "Leie", "Nei"),
    ("Ferge", "710000", "Ferge", "1100", "Transport", "Ferge", "Nei"),
    ("Forsikring", "750000", "Forsikring", "0100", "Felles", "Forsikring", "Nei"),
]

LEASE = [
    (10, "AA1", 1001, " Leie", "20240101-20240131", "1000.01", "250.00", "1250.01", 2, 99389),
    (30, "AA2", 1001, "Adm", "20240101-20240131", "100.02", "25.01", "125.03", 2, 99389),
    (10, "AA1", 1001, "Leie", "20231201-20231231", "-200.00", "-50.00", "-250.00", 2, 99389),
    (20, "AA3", 1001, "Ferge", "20240201-20240229", "83.30", "10.00", "93.30", 4, 99389),
    (99, "AA4", 1001, "Leie", "20231201-20231231", "500.00", "125.00", "625.00", 2, 99389),
    (20, "BB1", 1002, "Forsikring", None, "300.00", None, "300.00", 0, 11111),
    (20, "BB1", 1002, "Leie", "20231201-20231231", "500.00", "100.00", "600.00", 2, 11111),
    (10, "CC1", 1003, "Leie", "20231201-20231231", "100.01", "0.00", "100.01", 2, 11111),
]

PASS_ON_MAP = [
    (1, "Dekk", "702000", "Vedlikehold", "1100", "Transport", "Vedlikehold"),
    (2, "Bom", "710000", "Bom", "1100", "Transport", "Bom"),
    (3, "Dekk", "702000", "Vedlikehold", "1100", "Transport", "Vedlikehold"),
]

PASS_ON = [
    (10, 99389, 1, "AA1", "400.00", 2, 2001, "100.00"),
    (10, 99389, 3, None, "40.02", 2, 2001, "10.01"),
    (20, 99389, 2, "AA3", "50.00", 4, 2001, "6.00"),
    (20, 11111, 2, "BB1", "75.00", 0, 2002, "0.00"),
]


def _money(v):
    return None if v is None else D(v)


def tables(spark, lease=LEASE, lease_map=LEASE_MAP, pass_on=PASS_ON, pass_on_map=PASS_ON_MAP, centers=COST_CENTERS, batch=BATCH):
    lease_rows = [
        (batch, i + 2, cc, veh, inv, code, per, _money(a), _money(v), _money(t), vc, cu)
        for i, (cc, veh, inv, code, per, a, v, t, vc, cu) in enumerate(lease)
    ]
    pass_rows = [
        (batch, i + 2, cc, cu, code, veh, _money(a), vc, inv, _money(v))
        for i, (cc, cu, code, veh, a, vc, inv, v) in enumerate(pass_on)
    ]
    center_rows = [(batch, r, cc, unit, f"centre {cc}") for r, cc, unit in centers]
    return LandedTables(
        lease_lines=spark.createDataFrame(lease_rows, LEASE_LINES),
        pass_on_lines=spark.createDataFrame(pass_rows, PASS_ON_LINES),
        cost_center_source=spark.createDataFrame(center_rows, COST_CENTER_SOURCE),
        lease_accounts=spark.createDataFrame(list(lease_map), LEASE_ACCOUNTS),
        pass_on_accounts=spark.createDataFrame(list(pass_on_map), PASS_ON_ACCOUNTS),
    )
