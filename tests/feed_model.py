"""A row-at-a-time model of the change feed, for checking the set-based replay.

It applies changes one by one, in seq order, to dictionaries of rows, with
the same rules: targets must exist when the batch starts; an approval
reserves the request's pet; a delete takes the pet's requests with it.
"""

from __future__ import annotations

import datetime as dt
import re

LIMITS_PET = {"name": 100, "species": 50, "breed": 100, "size": 20, "gender": 10}
AGE = re.compile(r"^[ \t\n\x0b\f\r]*([+-]?[0-9]+)")
EXT = re.compile(r"^.+(\.[^.]*)$", re.S)
TYPES = re.compile(r"jpeg|jpg|png|webp")
EPOCH = dt.datetime(1970, 1, 1)


def rlen(v):
    return None if v is None else len(v.rstrip(" "))


def too_long(v, n):
    return v is not None and rlen(v) > n


def parse_age(v):
    if v is None or v == "":
        return None, False
    m = AGE.match(v)
    if not m:
        return None, True
    n = int(m.group(1))
    if not -2**31 <= n < 2**31:
        return None, True
    return n, False


def upload_info(u):
    if u is None:
        return None, None
    m = EXT.match(u["original_name"])
    ext = m.group(1) if m else ""
    ok = bool(TYPES.search(ext.lower())) and u["mime_type"] is not None and bool(
        TYPES.search(u["mime_type"]))
    if not ok:
        return "ignored", None
    if u["size_bytes"] > 5242880:
        return "too_large", None
    ms = (u["ts"] - EPOCH) // dt.timedelta(milliseconds=1)
    return "accepted", f"/uploads/{ms}-{u['seq']}{ext}"


def pet_invalid(c, verdict, with_status):
    if c["name"] is None or c["species"] is None:
        return True
    if any(too_long(c[k], n) for k, n in LIMITS_PET.items()):
        return True
    if with_status and too_long(c["status"], 20):
        return True
    if parse_age(c["age_months"])[1]:
        return True
    return verdict == "too_large"


def request_invalid(c):
    return (c["adopter_name"] is None or c["adopter_email"] is None
            or too_long(c["adopter_name"], 100) or too_long(c["adopter_email"], 150)
            or too_long(c["adopter_phone"], 20))


def typed_fields(c, mode):
    cut = lambda v, n: None if v is None else v[:n]
    return {
        "name": cut(c["name"], 100), "species": cut(c["species"], 50),
        "breed": cut(c["breed"], 100), "age_months": parse_age(c["age_months"])[0],
        "size": cut(c["size"], 20), "gender": cut(c["gender"], 10),
        "description": c["description"], "vaccinated": c["vaccinated"] == "on",
        "neutered": c["neutered"] == "on",
        "status": "available" if mode == "create" else (c["status"] or "available"),
    }


def replay(pets, adoptions, changes, uploads):
    """pets/adoptions: {id: row}; changes: rows; uploads: {seq: row}."""
    pets = {k: dict(v) for k, v in pets.items()}
    adoptions = {k: dict(v) for k, v in adoptions.items()}
    start_pets, start_reqs = set(pets), set(adoptions)
    next_pet, next_req = max(pets, default=0), max(adoptions, default=0)
    outcomes = {}
    for c in sorted(changes, key=lambda r: r["seq"]):
        op, t, seq = c["op"], c["target_id"], c["seq"]
        verdict, path = upload_info(uploads.get(seq))
        if op == "create_pet":
            if pet_invalid(c, verdict, False):
                outcomes[seq] = ("invalid", None)
                continue
            next_pet += 1
            row = typed_fields(c, "create")
            row.update(id=next_pet, image_url=path or "/img/pets/default.jpg",
                       created_at=c["ts"])
            pets[next_pet] = row
            outcomes[seq] = ("applied", next_pet)
        elif op == "update_pet":
            if pet_invalid(c, verdict, True):
                outcomes[seq] = ("invalid", None)
            elif t not in pets or t not in start_pets:
                outcomes[seq] = ("not_found", None)
            else:
                pets[t].update(typed_fields(c, "edit"))
                if path:
                    pets[t]["image_url"] = path
                outcomes[seq] = ("applied", None)
        elif op == "delete_pet":
            if t in pets and t in start_pets:
                del pets[t]
                for rid in [k for k, r in adoptions.items() if r["pet_id"] == t]:
                    del adoptions[rid]
                outcomes[seq] = ("applied", None)
            else:
                outcomes[seq] = ("not_found", None)
        elif op == "submit_request":
            if t not in pets or t not in start_pets or pets[t]["status"] != "available":
                outcomes[seq] = ("unavailable", None)
            elif request_invalid(c):
                outcomes[seq] = ("invalid", None)
            else:
                next_req += 1
                adoptions[next_req] = {
                    "id": next_req, "pet_id": t,
                    "adopter_name": c["adopter_name"][:100], "adopter_email": c["adopter_email"][:150],
                    "adopter_phone": None if c["adopter_phone"] is None else c["adopter_phone"][:20],
                    "adopter_address": c["adopter_address"], "message": c["message"],
                    "status": "pending", "created_at": c["ts"]}
                outcomes[seq] = ("applied", next_req)
        elif op == "set_status":
            if c["status"] not in ("approved", "rejected", "pending"):
                outcomes[seq] = ("invalid", None)
            elif t not in adoptions or t not in start_reqs:
                outcomes[seq] = ("not_found", None)
            else:
                adoptions[t]["status"] = c["status"]
                pid = adoptions[t]["pet_id"]
                if c["status"] == "approved" and pid in pets:
                    pets[pid]["status"] = "reserved"
                outcomes[seq] = ("applied", None)
        else:
            outcomes[seq] = ("invalid", None)
    return pets, adoptions, outcomes
