"""Decoding of landed poll responses.

A response body is decoded once with a fixed schema. Attributes become
``map<string, variant>`` so key order, case and JSON types are kept, and
geometry stays a variant so that malformed points can be recognised.

A response is *failed* when its body is null ('missing'), is not a JSON object
('unparsable': truncated text, HTML pages), or has a top-level ``error`` key
('service'). Everything else is a *poll*, possibly empty; a missing or null
``features`` key is an empty poll. Failed responses never count as polls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.values import is_integer, value_text
from tidemark.session import DEFAULT_ZONE

BODY_SCHEMA = ("struct<error: variant, "
               "features: array<struct<attributes: map<string, variant>, geometry: variant>>, "
               "exceededTransferLimit: variant>")

CORRUPT_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
FEATURE_SCHEMA = "struct<attributes: map<string, variant>, geometry: variant>"


def _enclosed(body: Column) -> Column:
    # A JSON reader stops after the first value. Inside this text a body must be exactly
    # one value, or the end mark is not reached. The mark is a hash of the body, so no
    # body can hold its own.
    return F.concat(F.lit('{"body":['), body, F.lit('],"end":'), F.xxhash64(body), F.lit("}"))


def _is_whole(body: Column, read: Column) -> Column:
    """Whether the enclosed body was read to its end as one value, without closing the text around it."""
    keys = F.json_object_keys(_enclosed(body))
    return ((read.getField("end") == F.xxhash64(body)) & (F.size(read.getField("body")) == 1)
            & (keys == F.array(F.lit("body"), F.lit("end"))))


def _only_value(body: Column, schema: str) -> Column:
    """The body as its one JSON value of the given type, else NULL."""
    read = F.from_json(_enclosed(body), f"struct<body: array<{schema}>, end: bigint>")
    return F.when(_is_whole(body, read), F.get(read.getField("body"), 0))


def failure_kind(body: Column) -> Column:
    """Failure kind of a body on its own: missing, unparsable, service, or NULL for a poll."""
    parts = _only_value(body, "struct<error: variant>")
    return (F.when(body.isNull(), F.lit("missing"))
            .when(parts.isNull(), F.lit("unparsable"))
            .when(parts["error"].isNotNull(), F.lit("service")))


def single_features(body: Column) -> Column:
    """The features of a body whose parts have unexpected types, each decoded on its own.

    An element that is not an object stays a feature without attributes and geometry.
    """
    texts = _only_value(body, "struct<features: array<string>>").getField("features")
    return F.transform(texts, lambda text: F.from_json(text, FEATURE_SCHEMA))


def body_status(body: Column, fits: Column, error: Column) -> Column:
    """Failure kind, error code and error message of a decoded body.

    Only a body that does not fit the decode schema is looked at again, to
    tell one that is not an object (unparsable) from an object whose parts
    have unexpected types (still a poll or a service error).
    """
    kind = (F.when(body.isNull(), F.lit("missing"))
            .when(fits, F.when(error.isNotNull(), F.lit("service")))
            .otherwise(failure_kind(body)))
    code = F.try_variant_get(error, "$.code", "variant")
    message = F.try_variant_get(error, "$.message", "variant")
    return F.struct(
        kind.alias("error_kind"),
        F.when(kind == "service", F.when(is_integer(code), F.try_variant_get(code, "$", "int")))
        .alias("error_code"),
        F.when(kind == "service", value_text(message)).alias("error_message"))


def with_zone(df: DataFrame, feeds: DataFrame) -> DataFrame:
    """Attach each row's feed time zone (the default zone when the feed is unknown).

    The feeds table has one row per feed, so the planner broadcasts it when
    its measured size is under the broadcast threshold and shuffles otherwise.
    """
    zones = feeds.select("feed_id", F.col("timezone").alias("_tz"))
    return (df.join(zones, "feed_id", "left")
            .withColumn("zone", F.coalesce(F.col("_tz"), F.lit(DEFAULT_ZONE)))
            .drop("_tz"))


def dealt(responses: DataFrame) -> DataFrame:
    """The responses in as many even parts as a shuffle has.

    Bodies are stored small and take long to read as reports. Read file by file, a few tasks would
    do most of that work, above all when only some dates are wanted.
    """
    parts = int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return responses.repartition(parts, "response_id", "feed_id", "run_ts")


def decode_responses(responses: DataFrame) -> DataFrame:
    """One row per landed row (copies included) with its decoded body.

    Adds is_poll, error_kind, error_code, error_message, features (empty
    array for an empty poll, NULL for a failure), feature_count and exceeded.
    The status fields come out of a one-element ``inline`` so that later
    filters on them stay above the decode instead of being copied below it,
    which would decode every body again.
    """
    keep = [c for c in responses.columns if c != "body"]
    schema = f"struct<body: array<{BODY_SCHEMA}>, end: bigint, _corrupt_record: string>"
    read = responses.select(*keep, "body", F.from_json(_enclosed(F.col("body")), schema, CORRUPT_OPTIONS).alias("_r"))
    fits = (F.col("_r._corrupt_record").isNull() & F.get("_r.body", F.lit(0)).isNotNull()
            & _is_whole(F.col("body"), F.col("_r")))
    parsed = read.select(*keep, "body", F.coalesce(fits, F.lit(False)).alias("_fits"), F.get("_r.body", F.lit(0)).alias("_p"))
    status = parsed.select(*keep, "body", "_fits", "_p",
                           F.inline(F.array(body_status(F.col("body"), F.col("_fits"), F.col("_p.error")))))
    is_poll = F.col("error_kind").isNull()
    features = F.when(F.col("_fits"), F.col("_p.features")).otherwise(single_features(F.col("body")))
    status = status.withColumn("features", F.when(is_poll, F.coalesce(features, F.array())))
    return status.select(
        *keep, is_poll.alias("is_poll"), "error_kind", "error_code", "error_message", "features",
        F.array_size("features").alias("feature_count"),
        F.when(is_poll, F.coalesce(F.try_variant_get(F.col("_p.exceededTransferLimit"), "$",
                                                     "boolean"), F.lit(False))).alias("exceeded"))




def quarantine(responses: DataFrame) -> DataFrame:
    """One row per distinct response_id with its poll/failure classification."""
    return (decode_responses(responses.select("response_id", "feed_id", "run_ts", "body"))
            .select("response_id", "feed_id", "run_ts", "is_poll", "error_kind",
                    "error_code", "error_message")
            .dropDuplicates(["response_id"]))



def flatten(responses: DataFrame) -> DataFrame:
    """One row per returned feature of every poll; an empty poll keeps one row."""
    decoded = decode_responses(responses.select("response_id", "feed_id", "run_ts", "body"))
    exploded = (decoded.where(F.col("is_poll"))
                .select("response_id", "feed_id", "run_ts", "feature_count",
                        F.posexplode_outer("features").alias("pos", "feature")))
    attrs = F.col("feature.attributes")
    geom = F.col("feature.geometry")
    return (exploded.select(
        "response_id", "feed_id", "run_ts",
        F.col("pos").cast("int").alias("pos"),
        F.when(F.col("pos").isNotNull(), F.when(attrs.isNull(), F.lit(0)).otherwise(F.size(attrs)))
        .cast("int").alias("attribute_count"),
        F.when(F.col("pos").isNotNull(), F.coalesce(F.map_keys(attrs), F.array().cast("array<string>")))
        .alias("attribute_keys"),
        F.when(F.col("pos").isNotNull(),
               F.coalesce(F.schema_of_variant(geom).startswith("OBJECT"), F.lit(False)))
        .alias("has_geometry"),
        F.col("feature_count").cast("int").alias("feature_count"))
        .dropDuplicates(["response_id", "pos"]))
