"""Accounts of the four roles: bulk onboarding, profile edits, soft deletion and
an audit of login attempts.

Phones are unique per role table. Onboarding keeps the first new account per
phone (lowest id) and drops phones already taken; soft deletion replaces the
phone with a random-looking token so the number can be registered again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.functions.expressions import password_digest, seeded_uuid
from courierflow.operators.views import open_sessions

# Columns of each role table that onboarding fills, with their defaults.
PERSON_DEFAULTS = {"is_deleted": False, "picture": None}
COURIER_DEFAULTS = {
    "is_blocked": False, "is_warned": False, "is_deleted": False, "is_in_order": False,
    "current_rate_amount": 0, "current_rate_count": 0, "picture": None, "cash": 0, "term": 0, "salary": 0,
}
RESTAURANT_DEFAULTS = {"is_working": True, "is_deleted": False}

ROLE_DEFAULTS = {
    "courier": COURIER_DEFAULTS,
    "curator": PERSON_DEFAULTS,
    "admin": PERSON_DEFAULTS,
    "restaurant": RESTAURANT_DEFAULTS,
}


def register_accounts(role: str, accounts: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Onboard ``new`` accounts of one role: ``(id, phone, password, ts, ...fields)``.

    Each gets the role's defaults, ``pass_hash`` = base64 of SHA-256 of the password,
    ``creation_datetime`` = ``ts``. A phone already in ``accounts``, or repeated among
    the new rows (all but the lowest id), is refused. Returns the table with the
    accepted rows appended, and their login rows ``(id, login, auth_type, roles)``.
    """
    taken = accounts.select("phone")
    first = new.groupBy("phone").agg(F.min("id").alias("id"))
    fresh = new.join(first, ["phone", "id"]).join(taken, "phone", "left_anti")
    values = {}
    for name, default in ROLE_DEFAULTS[role].items():
        if name not in fresh.columns:
            values[name] = F.lit(default)
    values["pass_hash"] = password_digest(F.col("password"))
    values["creation_datetime"] = F.col("ts").cast("timestamp_ntz")
    rows = fresh.withColumns(values)
    added = rows.select(*[F.col(f.name).cast(f.dataType) if f.name in rows.columns
                          else F.lit(None).cast(f.dataType).alias(f.name) for f in accounts.schema.fields])
    logins = rows.select(
        "id", F.col("phone").alias("login"), F.lit("plain").alias("auth_type"), F.array(F.lit(role)).alias("roles"))
    return accounts.unionByName(added), logins


def patch_accounts(role: str, accounts: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply profile edits keyed by id: ``picture`` for people, ``name`` and ``address``
    for restaurants. A null field leaves the stored value; the last patch of an id
    (by seq) wins."""
    fields = ["name", "address"] if role == "restaurant" else ["picture"]
    last = patches.groupBy("id").agg(*[
        F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f"_new_{f}") for f in fields])
    joined = accounts.join(last, "id", "left")
    return joined.select(*[
        F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in fields else F.col(c) for c in accounts.columns])


def soft_delete_accounts(accounts: DataFrame, ids: DataFrame, seed: int) -> DataFrame:
    """Mark the listed accounts deleted and replace their phone with a repeatable token
    (36 characters, hex in 8-4-4-4-12 groups) derived from the seed and the id."""
    target = ids.select(F.col(ids.columns[0]).alias("id")).distinct().withColumn("_hit", F.lit(True))
    joined = accounts.join(target, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = joined.withColumns({
        "is_deleted": F.col("is_deleted") | hit,
        "phone": F.when(hit, seeded_uuid(seed, F.col("id"))).otherwise(F.col("phone")),
    })
    return out.select(*accounts.columns)


# Role priority when one phone and password match several roles; lower wins.
ROLE_PRIORITY = {"admin": 0, "restaurant": 1, "curator": 2, "courier": 3}


def resolve_identities(attempts: DataFrame, restaurants: DataFrame, curators: DataFrame, couriers: DataFrame,
                       shifts: DataFrame, admins: DataFrame | None = None) -> DataFrame:
    """Match each login attempt ``(attempt_id, phone, pass_hash)`` to an undeleted account
    with exactly that phone and digest; the highest-priority role wins. A courier also
    gets its open shift. Unmatched attempts get a null role. ``matches`` counts the accounts that the attempt opens."""
    parts = [("restaurant", restaurants), ("curator", curators), ("courier", couriers)]
    if admins is not None:
        parts.insert(0, ("admin", admins))
    accounts = None
    for role, df in parts:
        p = df.filter(~F.col("is_deleted")).select(
            "phone", "pass_hash", F.lit(role).alias("role"), F.lit(ROLE_PRIORITY[role]).alias("prio"), "id")
        accounts = p if accounts is None else accounts.unionByName(p)
    matched = attempts.join(accounts, ["phone", "pass_hash"]).groupBy("attempt_id").agg(
        F.min_by(F.struct("role", "id"), F.struct("prio", "id")).alias("m"), F.count("*").alias("matches"))
    sessions = open_sessions(shifts).select(F.col("courier_id").alias("_cid"), F.col("id").alias("session_id"))
    out = attempts.select("attempt_id").join(matched, "attempt_id", "left").select(
        "attempt_id", F.col("m.role").alias("role"), F.col("m.id").alias("id"), F.coalesce("matches", F.lit(0)).alias("matches"))
    return out.join(sessions, (F.col("role") == "courier") & (F.col("id") == F.col("_cid")), "left").select(
        "attempt_id", "role", "id", "session_id", "matches")
