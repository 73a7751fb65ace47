"""Unwrapping raw pharmacy API responses into stock rows.

A response body is parsed once as a VARIANT (``try_parse_json``, JVM-side; a
malformed body gives null). An object with a ``drugs`` array yields its elements,
a bare array yields its elements, any other object yields itself. Fetches with a
non-2xx status or a malformed body are set aside with a reason instead of
failing the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.dedup import keep_first

INTEGER_TEXT = r"^-?\d+\z"

ITEM_FIELDS = ["drug_id", "drug_name", "category", "current_stock", "threshold", "expiry_date", "last_updated"]
INTEGER_FIELDS = {"drug_id", "current_stock", "threshold"}


def utc_date_of(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.to_date(F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch))


def _field(item: Column, name: str) -> Column:
    text = F.try_variant_get(item, f"$.{name}", "string")
    if name in INTEGER_FIELDS:
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast("long"))
    return text


def parse_fetches(fetches: DataFrame) -> DataFrame:
    """Fetches with the body parsed as a VARIANT and a rejection reason (null when accepted)."""
    parsed = fetches.withColumn("_v", F.try_parse_json(F.col("body")))
    ok_status = F.col("http_status").between(200, 299)
    reason = F.when(~ok_status, F.lit("status")).when(F.col("_v").isNull(), F.lit("malformed"))
    return parsed.withColumn("reject_reason", reason)


def classify_fetches(feed: DataFrame) -> DataFrame:
    """Distinct fetches (a fetch recorded twice counts once), parsed and classified."""
    return parse_fetches(keep_first(feed, ["fetch_id"], []))


def items_of(body: Column) -> Column:
    """The array of items a parsed body yields (empty for scalars and null)."""
    drugs = F.try_variant_get(body, "$.drugs", "array<variant>")
    bare = F.try_variant_get(body, "$", "array<variant>")
    is_object = F.schema_of_variant(body).startswith("OBJECT")
    return F.coalesce(drugs, bare, F.when(is_object, F.array(body)), F.array().cast("array<variant>"))


def items_from(parsed: DataFrame) -> DataFrame:
    """One row per item of every accepted fetch (repeats inside a body kept)."""
    exploded = parsed.where(F.col("reject_reason").isNull()).select(
        "fetch_id",
        "fetched_at",
        utc_date_of(F.col("fetched_at")).alias("snapshot_date"),
        F.posexplode(items_of(F.col("_v"))).alias("item_index", "_item"),
    )
    return exploded.select(
        "fetch_id",
        F.col("item_index").cast("int").alias("item_index"),
        "snapshot_date",
        *[_field(F.col("_item"), f).alias(f) for f in ITEM_FIELDS],
        "fetched_at",
    )


def rejects_from(parsed: DataFrame) -> DataFrame:
    """Fetches set aside: status outside 2xx or a malformed body, with the reason."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "fetch_id", "endpoint", "fetched_at", "http_status", "reject_reason", "body",
        utc_date_of(F.col("fetched_at")).alias("fetch_date"),
    )


def unwrap_feed(feed: DataFrame) -> DataFrame:
    """Items of the distinct, accepted fetches of a feed table."""
    return items_from(classify_fetches(feed))


def rejected_fetches(feed: DataFrame) -> DataFrame:
    """Rejected fetches of a feed table, each once."""
    return rejects_from(classify_fetches(feed))


# --- reference SQL (DuckDB) ------------------------------------------------------------------

_INT = "CASE WHEN regexp_full_match(json_extract_string(item, '$.{f}'), '-?\\d+') THEN CAST(json_extract_string(item, '$.{f}') AS BIGINT) END"

FEED_ITEMS_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM pharmacy_feed),
ok AS (SELECT * FROM f WHERE http_status BETWEEN 200 AND 299 AND json_valid(body)),
k AS (SELECT *, CASE WHEN json_type(body, '$.drugs') = 'ARRAY' THEN 'drugs' WHEN json_type(body) = 'ARRAY' THEN 'bare'
                     WHEN json_type(body) = 'OBJECT' THEN 'object' END AS kind FROM ok),
i AS (SELECT fetch_id, fetched_at, CAST(idx AS INTEGER) AS item_index, json_extract(body, '$.drugs[' || idx || ']') AS item
      FROM k, LATERAL unnest(range(CAST(json_array_length(body, '$.drugs') AS BIGINT))) t(idx) WHERE kind = 'drugs'
      UNION ALL
      SELECT fetch_id, fetched_at, CAST(idx AS INTEGER), json_extract(body, '$[' || idx || ']')
      FROM k, LATERAL unnest(range(CAST(json_array_length(body) AS BIGINT))) t(idx) WHERE kind = 'bare'
      UNION ALL
      SELECT fetch_id, fetched_at, 0, CAST(body AS JSON) FROM k WHERE kind = 'object')
SELECT fetch_id, item_index, CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date,
       {_INT.format(f='drug_id')} AS drug_id, json_extract_string(item, '$.drug_name') AS drug_name,
       json_extract_string(item, '$.category') AS category, {_INT.format(f='current_stock')} AS current_stock,
       {_INT.format(f='threshold')} AS threshold, json_extract_string(item, '$.expiry_date') AS expiry_date,
       json_extract_string(item, '$.last_updated') AS last_updated, fetched_at
FROM i
"""

LAND_PHARMACY_FEED_SQL = f"""
SELECT fetch_id, item_index, snapshot_date, drug_id, drug_name, category, current_stock, threshold, expiry_date, last_updated
FROM ({FEED_ITEMS_SQL}) x
"""


# --- fetching the API -----------------------------------------------------------------------

FETCH_SCHEMA = "fetch_id long, endpoint string, fetched_at timestamp, http_status int, body string"
FETCH_TIMEOUT_SECONDS = 30


def _fetch_batches(batches, timeout: float):
    """Fetch each endpoint of each Arrow batch; failures become a status, never an exception."""
    import datetime as dt
    import urllib.error
    import urllib.request

    import pandas as pd

    for pdf in batches:
        out = []
        for url in pdf["endpoint"]:
            fetched = dt.datetime.now(dt.timezone.utc)
            try:
                with urllib.request.urlopen(url, timeout=timeout) as resp:
                    status = getattr(resp, "status", None) or 200
                    body = resp.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as err:
                status, body = err.code, err.read().decode("utf-8", errors="replace")
            except (urllib.error.URLError, OSError, ValueError) as err:
                status, body = 0, str(err)
            out.append((url, fetched, int(status), body))
        yield pd.DataFrame(out, columns=["endpoint", "fetched_at", "http_status", "body"])


def fetch_endpoints(endpoints: DataFrame, timeout: float = FETCH_TIMEOUT_SECONDS) -> DataFrame:
    """Fetch every URL in the ``endpoint`` column on the executors, in Arrow batches.

    Returns rows shaped like the recorded feed. A transport failure gets status 0
    and the error text as body, so ``rejected_fetches`` sets it aside with the
    other failures instead of failing the run. ``fetch_id`` hashes the endpoint
    and fetch time. A fetch is not repeatable, so land the result (for example
    with ``landing.land_pharmacy_feed_from``) before using it more than once.
    """
    fetched = endpoints.select("endpoint").mapInPandas(
        lambda it: _fetch_batches(it, timeout),
        "endpoint string, fetched_at timestamp, http_status int, body string",
    )
    return fetched.select(
        F.xxhash64("endpoint", "fetched_at").alias("fetch_id"), "endpoint", "fetched_at", "http_status", "body"
    )
