"""Resolve "not modified" revisits of a web archive to full responses.

A revisit record says that a page had not changed since an earlier fetch. It
is joined, as of its time, to the latest earlier full response of the same
canonical URL; the validators are checked and the headers merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatscope.llm.columns import ascii_lower

# Headers of a 304 answer that never replace those of the stored response:
# they describe the message or the connection, not the page.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page; NULL stays NULL.

    Drops the scheme, user, default port, a leading ``www.``, fragment,
    campaign parameters and the last slash; lower-cases the host.
    """
    bare = F.regexp_replace(F.trim(url), r"(?s)#.*$", "")
    host = ascii_lower(F.regexp_extract(bare, r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r"^www\.|:(?:80|443)$", "")
    rest = F.regexp_extract(bare, r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*(.*)$", 1)
    rest = F.regexp_replace(rest, r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*(?:&|$)", "")
    return F.concat(host, F.regexp_replace(rest, r"[/?&]+$", ""))


def _lower_names(headers: Column) -> Column:
    """Header names lower-cased; of a name written twice the last value counts."""
    entries = F.transform(
        F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
        lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")),
    )
    return F.aggregate(
        entries,
        F.create_map().cast("map<string,string>"),
        lambda done, e: F.map_concat(
            F.map_filter(done, lambda k, _: k != e["key"]), F.map_from_entries(F.array(e))
        ),
    )


def merged_headers(stored: Column, update: Column) -> Column:
    """Headers of the stored response, updated by those a 304 answer may change."""
    allowed = F.map_filter(update, lambda k, _: ~k.isin(*KEPT_HEADERS))
    return F.map_concat(
        F.map_filter(stored, lambda k, _: ~F.array_contains(F.map_keys(allowed), k)), allowed
    )


def validators_match(stored: Column, revisit: Column) -> Column:
    """Whether a 304 answer can mean the stored response (two header maps).

    Entity tags are compared if the answer has one, without their weakness
    mark; else the modification dates. An answer without either fits.
    """
    tag = F.regexp_replace(F.element_at(revisit, "etag"), "^W/", "")
    stored_tag = F.regexp_replace(F.element_at(stored, "etag"), "^W/", "")
    date, stored_date = F.element_at(revisit, "last-modified"), F.element_at(stored, "last-modified")
    return (
        F.when(tag.isNotNull(), tag.eqNullSafe(stored_tag))
        .when(date.isNotNull(), date.eqNullSafe(stored_date))
        .otherwise(True)
    )


def resolve_revisits(records: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Every revisit of ``records`` with the response it stands for.

    ``records`` has ``record_id`` (long), ``url``, ``fetched_at`` (timestamp),
    ``kind`` (``response`` for full responses, ``revisit``; others are
    ignored), ``headers`` (map) and ``payload_digest``. Returns ``record_id``,
    ``url``, ``canonical_url``, ``fetched_at``, ``refers_to`` (the response's
    record), ``outcome``, and the resolved ``headers`` and ``payload_digest``.

    Only responses fetched strictly earlier count; of several at one time the
    largest record id is the latest. The outcome is ``resolved``,
    ``validator_mismatch`` (the latest response is another version; its id is
    given, its payload is not) or ``no_response`` (none earlier, or no URL or
    time). Unresolved revisits keep their own headers. Repeated records give
    repeated rows.

    Each URL's time line is cut into slices. A window runs inside a slice, and
    the last response of each slice, one row, is carried on to the later ones,
    so that a page fetched all the time is spread over many tasks.
    """
    known = records.where(F.col("kind").isin("response", "revisit")).select(
        "record_id",
        "url",
        canonical_url(F.col("url")).alias("canonical_url"),
        "fetched_at",
        F.floor(F.unix_micros("fetched_at") / (slice_seconds * 1_000_000)).alias("slice"),
        (F.col("kind") == "response").alias("full"),
        _lower_names(F.col("headers")).alias("headers"),
        "payload_digest",
    )
    placed = known.where(F.col("canonical_url").isNotNull() & F.col("slice").isNotNull())
    response = F.struct("fetched_at", "record_id", "payload_digest", F.map_entries("headers").alias("headers"))
    per_slice = placed.where("full").groupBy("canonical_url", "slice").agg(F.max(response).alias("last_response"))
    # Slices that hold revisits only must learn of earlier ones too.
    slices = placed.select("canonical_url", "slice").distinct().join(per_slice, ["canonical_url", "slice"], "left")
    earlier = Window.partitionBy("canonical_url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(
        "canonical_url", "slice", F.last("last_response", ignorenulls=True).over(earlier).alias("carried")
    )
    # At one time revisits stand before responses, so every response above is strictly earlier.
    inside = (
        Window.partitionBy("canonical_url", "slice")
        .orderBy("fetched_at", "full", "record_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matched = (
        placed.withColumn("inside", F.last(F.when(F.col("full"), response), ignorenulls=True).over(inside))
        .where("not full")
        .join(carried, ["canonical_url", "slice"], "left")
        .withColumn("found", F.coalesce("inside", "carried"))
    )
    unplaced = known.where("not full and (canonical_url is null or slice is null)")
    rows = matched.unionByName(unplaced, allowMissingColumns=True)
    stored = F.map_from_entries("found.headers")
    fits = F.col("found").isNotNull() & validators_match(stored, F.col("headers"))
    outcome = (
        F.when(F.col("found").isNull(), "no_response").when(fits, "resolved").otherwise("validator_mismatch")
    )
    return rows.select(
        "record_id",
        "url",
        "canonical_url",
        "fetched_at",
        F.col("found.record_id").alias("refers_to"),
        outcome.alias("outcome"),
        F.when(fits, merged_headers(stored, F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
        F.when(fits, F.col("found.payload_digest")).alias("payload_digest"),
    )
