import datetime as dt
import os
import tempfile
from pyspark.sql import functions as F
from pulsekit.sources.tables import read_delimited


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_tab_separated_read_with_schema(spark):
    folder = tempfile.mkdtemp(prefix="pulsekit-tsv-")
    with open(os.path.join(folder, "listings.tsv"), "w") as f:
        f.write("total_images\tlast_price\tlocality_name\n7\t4253000.0\tТаун\n8\t\tпосёлок Озборск\n")
    df = read_delimited(spark, os.path.join(folder, "listings.tsv"), sep="\t", schema="total_images int, last_price double, locality_name string")
    assert _rows(df) == [(7, 4253000.0, "Таун"), (8, None, "посёлок Озборск")]
    inferred = read_delimited(spark, os.path.join(folder, "listings.tsv"), sep="\t")
    assert dict(inferred.dtypes)["total_images"] == "int"
