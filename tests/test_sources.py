"""Reading the raw extract from CSV gives the same staged rows as from Parquet."""

import csv
import os

from churnwise.operators.cleaning import stage_subscribers
from churnwise.sources.files import read_subscribers_csv
from tests.fixtures import GOLDEN_CSV, golden_rows, raw_frame


def test_csv_round_trip(spark, scratch):
    path = os.path.join(scratch, "subscribers.csv")
    rows = golden_rows()
    with open(path, "w", newline="") as fh:
        writer = csv.DictWriter(fh, fieldnames=list(rows[0]), quoting=csv.QUOTE_ALL)
        writer.writeheader()
        writer.writerows(rows)
    from_csv = stage_subscribers(read_subscribers_csv(spark, path)).drop("_loaded_at")
    from_rows = stage_subscribers(raw_frame(spark, rows)).drop("_loaded_at")
    assert from_csv.exceptAll(from_rows).count() == 0 and from_rows.exceptAll(from_csv).count() == 0
    blank = [r for r in read_subscribers_csv(spark, path).collect() if r["customerID"] == "G1"][0]
    assert blank["TotalCharges"] == " "
    assert GOLDEN_CSV.startswith("customerID,")
