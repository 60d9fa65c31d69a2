"""Alias profiles: which attribute names fill each canonical report field.

Feeds name the same field differently (Address, address, Location, Street,
Block, ...). A profile lists, per canonical field, the attribute names to try
in order; matching is exact and case-sensitive, and the first present value
wins (see ``values.is_present``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.values import is_present

# Alias lists of the archive job, in the order they are tried.
ARCHIVE_PROFILE = {
    "title": ["CommonName", "commonname", "Type", "type", "Description", "Address"],
    "address": ["Address", "address", "Location", "location", "Street", "Block"],
    "time_create": ["TimeCreate", "timecreate", "CreateDate", "Created", "Updated", "LastUpdate"],
    "object_id": ["ESRI_OID", "OBJECTID", "ObjectId", "objectid", "FID"],
    "incident": ["Incident", "incident"],
    "time_create_utc": ["TimeCreateUTC", "timecreateutc"],
}

# Alias lists of the backfill job: the archive lists without ESRI_OID.
BACKFILL_PROFILE = {
    "title": ["CommonName", "commonname", "Type", "type", "Description", "Address"],
    "address": ["Address", "address", "Location", "location", "Street", "Block"],
    "time_create": ["TimeCreate", "timecreate", "CreateDate", "Created", "Updated", "LastUpdate"],
    "object_id": ["OBJECTID", "ObjectId", "objectid", "FID"],
}

# Alias lists of the live view.
LIVE_PROFILE = {
    "title": ["CommonName", "commonname", "Type", "type", "Description", "description",
              "Address", "address"],
    "address": ["Address", "address", "Location", "location", "Street", "street",
                "Block", "block"],
    "time_create": ["TimeCreate", "timecreate", "CreateDate", "created_date", "Created",
                    "created", "Updated", "LastUpdate"],
    "object_id": ["OBJECTID", "ObjectId", "objectid", "FID"],
}

# Candidate time fields probed by a backfill, in probe order.
TIME_PROBE_FIELDS = ["TimeCreate", "timecreate", "CreateDate", "created_date", "Created",
                     "created", "Updated", "LastUpdate"]

# Attributes the live view never shows as the extra note.
EXTRA_SKIP_KEYS = ["OBJECTID", "ObjectId", "objectid", "Shape", "Shape_Length", "Shape_Area",
                   "Address", "CommonName", "TimeCreate"]


def first_present_key(attrs: Column, names: list[str]) -> Column:
    """The first of ``names`` that has a present value in the attribute map, else NULL."""
    present = F.filter(F.array(*map(F.lit, names)), lambda name: is_present(F.element_at(attrs, name)))
    return F.get(present, F.lit(0))
