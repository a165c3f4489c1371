"""URL filters as of the time of fetching.

List entries carry the day they were added or taken off. They become intervals
of validity, and every capture is judged by the entries in force when it was
fetched, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity(entries: DataFrame) -> DataFrame:
    """(domain, valid_from, valid_to) from rows (domain, changed_at, listed).

    An entry holds from its change until the domain's next one; valid_to is
    null while it still holds. Of changes at the same time a listing wins.
    Rows with a null are ignored.
    """
    changes = (entries.select(F.lower("domain").alias("domain"), "changed_at", "listed").dropna()
               .groupBy("domain", "changed_at").agg(F.max("listed").alias("listed")))
    following = F.lead("changed_at").over(Window.partitionBy("domain").orderBy("changed_at"))
    return changes.select("domain", F.col("changed_at").alias("valid_from"), following.alias("valid_to"), "listed") \
        .where("listed").drop("listed")


def listed_at_fetch(captures: DataFrame, entries: DataFrame, key: str = "page_id", url: str = "url",
                    fetched: str = "fetched_at") -> DataFrame:
    """Captures whose host or a parent domain was listed when they were fetched.

    Returns (key, domain, valid_from): the most specific entry in force, one
    row per distinct key. Captures without key, host or time are never listed.
    """
    hosts = captures.select(F.col(key).alias("key"), host(F.col(url)).alias("host"), F.col(fetched).alias("at")).dropna()
    asked = hosts.select("key", "at", F.explode(_parents(F.col("host"))).alias("domain"))
    in_force = (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    entry = F.struct(F.length("domain").alias("size"), "domain", "valid_from")
    return (asked.join(validity(entries), "domain").where(in_force).groupBy("key").agg(F.max(entry).alias("entry"))
            .select(F.col("key").alias(key), "entry.domain", "entry.valid_from"))


def host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and final dot; null if there is none."""
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    return F.nullif(F.rtrim(found, F.lit(".")), F.lit(""))


def _parents(host: Column) -> Column:
    """A host and the domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
