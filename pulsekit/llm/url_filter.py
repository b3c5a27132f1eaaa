"""URL block lists with dates: each capture is judged by the entries in force when it was fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.session import materialize


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated list changes into ``entry, category, valid_from, valid_to`` intervals.

    ``changes`` has ``entry`` (a host or domain), ``category``, ``changed_on`` (date) and ``listed``
    (true: put on the list, false: taken off). An interval runs from the day of the change up to, but
    without, the day of the next one; the last one has a null end. On a day with several changes the
    entry counts as listed if one of them lists it. Changes without entry, date or ``listed`` are
    ignored. Changes are first reduced to one a day, so an entry's window holds at most its days.
    """
    days = (
        changes.where("entry is not null and changed_on is not null and listed is not null")
        .groupBy(F.lower("entry").alias("entry"), "category", "changed_on")
        .agg(F.max("listed").alias("listed"))
    )
    following = F.lead("changed_on").over(Window.partitionBy("entry", "category").orderBy("changed_on"))
    return days.withColumn("valid_to", following).where("listed").select("entry", "category", F.col("changed_on").alias("valid_from"), "valid_to")


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``blocked`` and ``categories`` to captures with ``url`` and ``fetched_on``.

    An entry covers its own host and all hosts below it. ``categories`` lists, in order, those of the
    covering entries in force on the day of the fetch. Captures whose URL has no host, or without a
    date, match nothing and aren't blocked. All rows and columns are kept, repeated rows included;
    columns already named ``blocked`` or ``categories`` are replaced.

    The as-of join runs once for every distinct host and day: each host is looked up under its own name
    and every parent domain, where one row holds all intervals of an entry. No side is broadcast on
    trust, and a host with a third of all captures is one row in the join. Entries and verdicts are
    stored before they are joined, so that Spark can split the rows of a common domain or host.
    """
    address = F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    host = F.nullif(F.rtrim(address, F.lit(".")), F.lit(""))
    kept = captures.drop("blocked", "categories")
    keyed = kept.select(F.struct(*kept.columns).alias("row"), host.alias("host"), "fetched_on")
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = keyed.where("host is not null and fetched_on is not null").select("host", "fetched_on").distinct()

    period = F.struct("valid_from", "valid_to", "category")
    entries = materialize(validity_intervals(changes).groupBy("entry").agg(F.collect_list(period).alias("periods")))
    in_force = F.filter("periods", lambda p: (p["valid_from"] <= F.col("fetched_on")) & (p["valid_to"].isNull() | (F.col("fetched_on") < p["valid_to"])))
    verdicts = materialize(
        asked.select("host", "fetched_on", F.explode(parents).alias("entry"))
        .join(entries, "entry")
        .select("host", "fetched_on", F.explode(in_force).alias("period"))
        .groupBy("host", "fetched_on")
        .agg(F.sort_array(F.collect_set("period.category")).alias("categories"))
        .withColumn("blocked", F.lit(True))
    )
    return keyed.join(verdicts, ["host", "fetched_on"], "left").select(
        "row.*", F.coalesce("blocked", F.lit(False)).alias("blocked"), F.coalesce("categories", F.array().cast("array<string>")).alias("categories")
    )
