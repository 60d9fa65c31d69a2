"""Feature normalisation: one feature of a poll into a report.

Work happens in stages of plain projections: first the name of the attribute
that fills each canonical field, then its variant, then texts, keys and
points. Each stage's columns are computed once per feature and referenced by
name. Aliases are tried inside array functions, not written out one by one:
the generated code stays small enough for the JVM to compile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.aliases import ARCHIVE_PROFILE, first_present_key
from tidemark.functions.geo import point_columns
from tidemark.functions.values import (comparable_attributes, is_truthy, python_text,
                                       sorted_attributes_json, value_text)

TEXT_FIELDS = ["incident", "object_id", "title", "address", "time_create", "time_create_utc"]


def event_key(incident: Column, object_id: Column, address: Column, time_create: Column,
              map_x: Column, map_y: Column) -> tuple[Column, Column]:
    """Stable event key and its source: incident, object id, or a hash fallback.

    A truthy incident gives ``incident-<text>`` (numeric 0 falls through, the
    string "0" does not); a present object id gives ``oid-<text>``; otherwise
    the first 16 hex digits of SHA-1 over ``address|time|MapX|MapY`` printed
    as Python prints them. Geometry never enters the key.
    """
    seed = F.array_join(F.transform(F.array(address, time_create, map_x, map_y), python_text), "|")
    fallback = F.concat(F.lit("fallback-"), F.substring(F.sha1(F.encode(seed, "UTF-8")), 1, 16))
    truthy = is_truthy(incident)
    key = (F.when(truthy, F.concat(F.lit("incident-"), value_text(incident)))
           .when(object_id.isNotNull(), F.concat(F.lit("oid-"), value_text(object_id)))
           .otherwise(fallback))
    source = (F.when(truthy, F.lit("incident"))
              .when(object_id.isNotNull(), F.lit("oid"))
              .otherwise(F.lit("fallback")))
    return key, source


def with_resolved(df: DataFrame, profile: dict[str, list[str]] = ARCHIVE_PROFILE,
                  feature: str = "feature") -> DataFrame:
    """Add ``_attrs``, ``_geom`` and, per profile field, ``<field>_v`` and ``<field>_key``."""
    staged = df.withColumns({
        "_attrs": F.col(feature).getField("attributes"),
        "_geom": F.col(feature).getField("geometry"),
    })
    keys = {field + "_key": first_present_key(F.col("_attrs"), names) for field, names in profile.items()}
    return staged.withColumns(keys).withColumns(
        {field + "_v": F.element_at(F.col("_attrs"), F.col(field + "_key")) for field in profile})


def with_archive_report(df: DataFrame, feature: str = "feature", with_attributes: bool = False,
                        with_fingerprint: bool = False) -> DataFrame:
    """Add the archive report columns of each feature row.

    Adds event_id, key_source, the raw texts of incident, object_id, title,
    address, time_create and time_create_utc, their variants (``*_v``),
    ``type_v`` (the raw Type attribute), lat and lon (NULL unless numeric) and
    optionally ``attributes_json`` and a change ``fingerprint``.
    """
    staged = with_resolved(df, ARCHIVE_PROFILE, feature)
    staged = staged.withColumns({
        "type_v": F.element_at(F.col("_attrs"), F.lit("Type")),
        "_map_x": F.element_at(F.col("_attrs"), F.lit("MapX")),
        "_map_y": F.element_at(F.col("_attrs"), F.lit("MapY")),
        **{"_pt_" + k: v for k, v in point_columns(F.col("_geom")).items()
           if k in ("lat", "lon")},
    })
    event_id, key_source = event_key(F.col("incident_v"), F.col("object_id_v"),
                                     F.col("address_v"), F.col("time_create_v"),
                                     F.col("_map_x"), F.col("_map_y"))
    cols: dict[str, Column] = {"event_id": event_id, "key_source": key_source}
    for f in TEXT_FIELDS:
        cols[f] = value_text(F.col(f + "_v"))
    cols["lat"] = F.col("_pt_lat")
    cols["lon"] = F.col("_pt_lon")
    if with_attributes:
        cols["attributes_json"] = sorted_attributes_json(F.col("_attrs"))
    if with_fingerprint:
        cols["_canon_attrs"] = comparable_attributes(F.col("_attrs"))
    out = staged.withColumns(cols)
    if with_fingerprint:
        out = out.withColumn("fingerprint", report_fingerprint())
    drop = ["_attrs", "_geom", "_map_x", "_map_y", "_pt_lat", "_pt_lon",
            "_canon_attrs"] + [f + "_key" for f in ARCHIVE_PROFILE]
    return out.drop(*drop)


def report_fingerprint() -> Column:
    """96-bit hash of every report value a change must notice (after with_archive_report).

    Attributes enter as key-sorted pairs whose numbers compare by value.
    """
    payload = F.struct(F.col("event_id"), *[F.col(f) for f in TEXT_FIELDS],
                       F.col("lat"), F.col("lon"), F.col("_canon_attrs"))
    return F.concat_ws(":", F.xxhash64(payload).cast("string"), F.hash(payload).cast("string"))


def archive_reports(features: DataFrame, keep: list[str], with_attributes: bool = False,
                    with_fingerprint: bool = False) -> DataFrame:
    """Report rows from exploded feature rows (columns ``keep``, pos, feature)."""
    base = features.select(*keep, F.col("pos").cast("int").alias("pos"), "feature")
    return with_archive_report(base, "feature", with_attributes, with_fingerprint).drop("feature")
