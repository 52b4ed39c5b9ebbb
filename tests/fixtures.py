"""Small raw subscriber tables built by the tests (invented customers)."""

from __future__ import annotations

import csv
import io
from decimal import Decimal

from churnwise.schema import SUBSCRIBER_SCHEMA

# Eight boundary customers (made up for the tests): tenure and charge edges,
# every household type, no internet, no phone and a blank total.
GOLDEN_CSV = """customerID,gender,SeniorCitizen,Partner,Dependents,tenure,PhoneService,MultipleLines,InternetService,OnlineSecurity,OnlineBackup,DeviceProtection,TechSupport,StreamingTV,StreamingMovies,Contract,PaperlessBilling,PaymentMethod,MonthlyCharges,TotalCharges,Churn
G1,Female,1,No,No,0,Yes,No,Fiber optic,No,No,No,No,No,No,Month-to-month,Yes,Electronic check,70.01," ",Yes
G2," MALE ",0,Yes,Yes,12,Yes,Yes,DSL,Yes,Yes,Yes,Yes,Yes,Yes,One year,No,Credit card (automatic),70.00,840.00,Yes
G3,Male,0,Yes,No,13,Yes,No,No,No internet service,No internet service,No internet service,No internet service,No internet service,No internet service,Two year,No,Bank transfer (automatic),34.99,454.87,No
G4,Female,0,No,Yes,24,No,No phone service,DSL,No,No,No,No,No,No,Two year,Yes,Mailed check,35.00,100.01,Yes
G5,Male,0,No,No,25,Yes,Yes,Fiber optic,No,No,No,No,Yes,No,Month-to-month,Yes,Credit card (automatic),65.00,1625.00,No
G6,Female,0,Yes,No,48,Yes,No,Fiber optic,Yes,No,No,No,No,Yes,Month-to-month,Yes,Bank transfer (automatic),90.00,4320.00,No
G7,Male,0,No,No,49,Yes,Yes,Fiber optic,No,Yes,No,No,No,No,Month-to-month,No,Electronic check,89.99,4409.51,Yes
G8,Female,1,No,No,11,Yes,No,Fiber optic,No,No,No,No,No,No,Month-to-month,Yes,Electronic check,64.99,714.89,No
"""

INT_COLS = {"SeniorCitizen", "tenure"}


def _typed(row: dict) -> tuple:
    out = []
    for f in SUBSCRIBER_SCHEMA.fields:
        v = row.get(f.name)
        if v is None:
            out.append(None)
        elif f.name in INT_COLS:
            out.append(int(v))
        elif f.name == "MonthlyCharges":
            out.append(Decimal(v))
        else:
            out.append(v)
    return tuple(out)


def golden_rows() -> list[dict]:
    return [dict(r) for r in csv.DictReader(io.StringIO(GOLDEN_CSV))]


def raw_frame(spark, rows: list[dict]):
    return spark.createDataFrame([_typed(r) for r in rows], SUBSCRIBER_SCHEMA)


def variant(base: dict, **changes) -> dict:
    row = dict(base)
    row.update(changes)
    return row
