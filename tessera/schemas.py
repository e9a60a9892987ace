"""Declared schemas of the eight input tables, in file order.

Every job reads its tables with these schemas instead of inferring them, so a
changed upstream type fails the read instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (DataType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

_TYPES: dict[str, DataType] = {"STRING": StringType(), "INT": IntegerType(),
                               "BIGINT": LongType(), "DOUBLE": DoubleType()}

TABLE_DDL: dict[str, str] = {
    # One row per bid on an online auction.
    "bids": (
        "auctionid STRING, bid DOUBLE, bidtime DOUBLE, bidder STRING, bidderrate INT, "
        "openbid DOUBLE, price DOUBLE, itemtype STRING, daystolive INT"
    ),
    # One row per offence listed in a police incident report.
    "incidents": (
        "incidentnum STRING, category STRING, description STRING, dayofweek STRING, "
        "date STRING, time STRING, pddistrict STRING, resolution STRING, address STRING, "
        "x DOUBLE, y DOUBLE, pdid STRING"
    ),
    # Fixed lookups: a category seen at an address, and an address's district.
    "address_categories": "category STRING, address STRING",
    "address_districts": "pddistrict STRING, address STRING",
    # One row per scheduled flight.
    "flights": (
        "dofm INT, dofw INT, carrier STRING, tailnum STRING, flnum INT, org_id BIGINT, "
        "origin STRING, dest_id BIGINT, dest STRING, crsdeptime DOUBLE, deptime DOUBLE, "
        "depdelaymins DOUBLE, crsarrtime DOUBLE, arrtime DOUBLE, arrdelay DOUBLE, "
        "crselapsedtime DOUBLE, dist INT"
    ),
    # Movie catalogue and the rating log.
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "ratings": "user_id BIGINT, product BIGINT, rating DOUBLE, rated_at STRING",
    # Raw lines of the user profile file: user_id::gender::age::occupation::zip.
    "user_lines": "line STRING",
}

# Columns that may lack a value; every row has all others.
OPTIONAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "bids": ("bidder", "bidderrate"),
    "incidents": ("pddistrict", "x", "y"),
    "address_categories": (),
    "address_districts": (),
    "flights": ("tailnum", "deptime", "depdelaymins", "arrtime", "arrdelay"),
    "movies": ("genres",),
    "ratings": ("rated_at",),
}

TABLES: tuple[str, ...] = tuple(TABLE_DDL)


def schema_of(table: str) -> StructType:
    """The declared StructType of ``table`` (needs no running session)."""
    fields = []
    for column in TABLE_DDL[table].split(","):
        name, type_name = column.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)
