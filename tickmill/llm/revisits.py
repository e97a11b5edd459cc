"""Resolution of web captures that only say that a page had not changed.

A crawler that asks for a page it already has may get the answer "not modified", with headers but no body. Such a
revisit stands for the latest full response of the same page before it, if the validators of the two agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmill.llm.steps import numbered
from tickmill.session import new_run_dir

#: Headers that describe the connection or the body that was sent, which a revisit may not change.
BODY_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page.

    Drops the scheme, user, default port, fragment and a final slash, puts the host in lower case and the
    parameters in order. Null stays null.
    """
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    rest = F.regexp_replace(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^([^/?]*)", 1)), r":(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.regexp_extract(rest, r"\?(.*)$", 1)
    ordered = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda part: part != "")), "&")
    return F.concat(host, path, F.when(ordered != "", F.concat(F.lit("?"), ordered)).otherwise(""))


def lower_names(headers: Column) -> Column:
    """Headers with names in lower case; of names that then are equal one counts. Null gives none."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    names = F.array_distinct(F.transform(entries, lambda entry: F.lower(entry["key"])))
    last = lambda name: F.element_at(F.filter(entries, lambda entry: F.lower(entry["key"]) == name), -1)["value"]
    return F.map_from_arrays(names, F.transform(names, last))


def validators_agree(own: Column, stored: Column) -> Column:
    """Whether a revisit can stand for a response: by entity tag (compared weakly), else by modification date.

    Without a validator that both have, nothing speaks against it.
    """
    tag = lambda headers: F.regexp_replace(F.trim(headers["etag"]), "^W/", "")
    date = lambda headers: F.trim(headers["last-modified"])
    return F.coalesce(tag(own) == tag(stored), date(own) == date(stored), F.lit(True))


def merged_headers(own: Column, stored: Column) -> Column:
    """The stored headers, updated with those of the revisit that may change them."""
    new = F.map_filter(own, lambda name, _: ~name.isin(BODY_HEADERS))
    kept = F.map_filter(stored, lambda name, _: ~F.map_contains_key(new, name))
    return F.map_concat(kept, new)


def latest_response(captures: DataFrame, block: str = "day", key: str = "record_id") -> DataFrame:
    """For each revisit its page's latest full response before it: ``key`` of both, the latter as ``response_key``.

    The captures of a page are divided into time blocks, so that a page captured very often is spread over many
    tasks. A block looks up its own captures first; only one row for each block then carries the last response
    over to later blocks.
    """
    full = F.when(F.col("kind") == "response", F.col(key))
    rows = captures.where("url is not null and captured_at is not null").select(
        canonical_url(F.col("url")).alias("page"),
        F.date_trunc(block, "captured_at").alias("block"),
        "captured_at",
        "record_id",
        F.col(key).alias("key"),
        (F.col("kind") == "revisit").alias("revisit"),
        full.alias("full"),
    )
    earlier = Window.partitionBy("page", "block").orderBy("captured_at", "record_id", "key")
    inside = rows.withColumn("found", F.last("full", ignorenulls=True).over(earlier.rowsBetween(Window.unboundedPreceding, -1)))
    blocks = (
        rows.groupBy("page", "block")
        .agg(F.max(F.when(F.col("full").isNotNull(), F.struct("captured_at", "record_id", "full"))).alias("last"))
        .select(
            "page",
            "block",
            F.last("last.full", ignorenulls=True)
            .over(Window.partitionBy("page").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
            .alias("carried"),
        )
    )
    return inside.where("revisit").join(blocks, ["page", "block"], "left").select(
        F.col("key").alias(key), F.coalesce("found", "carried").alias("response_key")
    )


def resolve_revisits(captures: DataFrame, block: str = "day") -> DataFrame:
    """Give every revisit in ``captures`` the body and headers it stands for.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``kind`` (``response`` for a full response,
    ``revisit`` for a not-modified answer, anything else is ignored), ``headers`` (name to value) and ``body``.
    Returns ``record_id``, ``url``, ``captured_at``, ``response_id``, ``outcome``, ``headers`` and ``body`` for
    every revisit. The outcome is ``resolved``; ``changed`` if the validators of the latest earlier response
    differ, which leaves the revisit without a body; or ``missing`` if there is no earlier response or the
    revisit has no url or time. Captures of the same time are in the order of their ids. A repeated revisit comes out as
    often as it is there, each time with one response. Other columns are ignored.
    """
    known = ["record_id", "url", "captured_at", "kind", "headers", "body"]
    captures = numbered(captures.select(*known), new_run_dir(captures.sparkSession, "captures"))
    names = lower_names(F.col("headers"))
    revisits = captures.where("kind = 'revisit'").select("row_no", "record_id", "url", "captured_at", names.alias("own"))
    stored = captures.where("kind = 'response'").select(
        F.col("row_no").alias("response_key"), F.col("record_id").alias("response_id"), names.alias("stored"), F.col("body").alias("stored_body")
    )
    found = revisits.join(latest_response(captures, block, "row_no"), "row_no", "left").join(stored, "response_key", "left")
    outcome = (
        F.when(F.col("response_key").isNull(), "missing")
        .when(validators_agree(F.col("own"), F.col("stored")), "resolved")
        .otherwise("changed")
    )
    right = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "captured_at",
        "response_id",
        "outcome",
        F.when(right, merged_headers(F.col("own"), F.col("stored"))).otherwise(F.col("own")).alias("headers"),
        F.when(right, F.col("stored_body")).alias("body"),
    )
