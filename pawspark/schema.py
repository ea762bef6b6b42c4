"""The stored tables and raw inputs: types, limits, defaults and domains.

Stored tables mirror the web application's relational DDL with 64-bit keys.
The database enforced NOT NULL, the VARCHAR lengths and the keys; the value
domains below were conventions of the web forms only.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


USERS = _struct(
    ("id", _L, False), ("name", _S, False), ("email", _S, False),
    ("password_hash", _S, False), ("created_at", _TS, True))

PETS = _struct(
    ("id", _L, False), ("name", _S, False), ("species", _S, False),
    ("breed", _S, True), ("age_months", _I, True), ("size", _S, True),
    ("gender", _S, True), ("description", _S, True), ("image_url", _S, True),
    ("vaccinated", _B, True), ("neutered", _B, True), ("status", _S, True),
    ("created_at", _TS, True))

ADOPTIONS = _struct(
    ("id", _L, False), ("pet_id", _L, True), ("adopter_name", _S, False),
    ("adopter_email", _S, False), ("adopter_phone", _S, True),
    ("adopter_address", _S, True), ("message", _S, True), ("status", _S, True),
    ("created_at", _TS, True))

PET_FORM_FIELDS = ["name", "species", "breed", "age_months", "size", "gender",
                   "description", "vaccinated", "neutered"]
REQUEST_FORM_FIELDS = ["adopter_name", "adopter_email", "adopter_phone",
                       "adopter_address", "message"]
# Payload fields of a change, in feed column order.
PAYLOAD_FIELDS = PET_FORM_FIELDS + ["status"] + REQUEST_FORM_FIELDS

CHANGES = _struct(
    ("seq", _L, False), ("ts", _TS, False), ("op", _S, False),
    ("target_id", _L, True), *[(f, _S, True) for f in PAYLOAD_FIELDS])

UPLOADS = _struct(
    ("seq", _L, False), ("ts", _TS, False), ("original_name", _S, False),
    ("mime_type", _S, True), ("size_bytes", _L, False))

FORM_POSTS = _struct(
    ("post_id", _L, False), ("received_at", _TS, False), ("route", _S, False),
    ("content_type", _S, True), ("body", _S, False))

TABLES: dict[str, T.StructType] = {
    "users": USERS, "pets": PETS, "adoptions": ADOPTIONS,
    "changes": CHANGES, "uploads": UPLOADS, "form_posts": FORM_POSTS,
}
STORED_TABLES = ("users", "pets", "adoptions")

# Column length limits of the stored tables (VARCHAR(n)).
LIMITS: dict[str, dict[str, int]] = {
    "pets": {"name": 100, "species": 50, "breed": 100, "size": 20, "gender": 10,
             "status": 20},
    "adoptions": {"adopter_name": 100, "adopter_email": 150, "adopter_phone": 20,
                  "status": 20},
    "users": {"name": 100, "email": 150},
}

# NOT NULL text columns of the stored tables (keys are never NULL).
NOT_NULL: dict[str, list[str]] = {
    "pets": ["name", "species"],
    "adoptions": ["adopter_name", "adopter_email"],
    "users": ["name", "email", "password_hash"],
}

# What a column holds if a new row leaves it out; an explicit NULL stays NULL.
# LOAD_TIME stands for the time at which the row is stored.
LOAD_TIME = object()
DEFAULTS: dict[str, dict[str, object]] = {
    "users": {"created_at": LOAD_TIME},
    "pets": {"vaccinated": False, "neutered": False, "status": "available", "created_at": LOAD_TIME},
    "adoptions": {"status": "pending", "created_at": LOAD_TIME},
}

# Value domains the web forms offer.
SPECIES = ("dog", "cat", "other")
SIZES = ("small", "medium", "large")
GENDERS = ("male", "female")
PET_STATUSES = ("available", "reserved", "adopted")
REQUEST_STATUSES = ("pending", "approved", "rejected")

# Change-feed operations.
OPS = ("create_pet", "update_pet", "delete_pet", "submit_request", "set_status")

# Stored defaults and paths.
DEFAULT_IMAGE = "/img/pets/default.jpg"
UPLOAD_PREFIX = "/uploads/"
MAX_UPLOAD_BYTES = 5 * 1024 * 1024

OUTCOMES = ("applied", "invalid", "unavailable", "not_found", "conflict")
