"""Member writes: bulk registration and partial profile updates, with unique e-mails.

E-mail uniqueness across a batch is decided relationally: for every e-mail, the
earliest statically valid claim (by seq) wins, unless a starting member already
holds it. The member as left by earlier requests is a running last value per
field; an ordered fold is kept only for members sharing their starting e-mail.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from bazaar.functions.text import normalise_email, strip, strip_or_empty
from bazaar.plans.folds import fold_by_key
from bazaar.plans.ids import assign_dense_ids, current_max
from bazaar.plans.ranking import running_last
from bazaar.sources.requests import requests_for
from bazaar.sources.snapshots import publish_tables
from bazaar.tables import load_tables

EMAIL_NEEDS_AT = "email must contain @"
NAME_REQUIRED = "full_name is required"
ADDRESS_REQUIRED = "address is required"
# Texts for profile edits, where only fields that are given can be wrong.
EDIT_NEEDS_AT = 'email must contain "@"'
NAME_EMPTY = "full_name cannot be empty"
ADDRESS_EMPTY = "address cannot be empty"
EMAIL_REGISTERED = "email already registered"
EMAIL_IN_USE = "email already in use"


@dataclass
class RegistrationResult:
    outcomes: DataFrame        # seq, status, errors, user_id, email, full_name, address
    members: DataFrame         # starting members plus the created ones
    account_balance: DataFrame  # starting balances plus a zero row per created member


def register_users(requests: DataFrame, members: DataFrame, account_balance: DataFrame,
                   created_at_col: str = "ts") -> RegistrationResult:
    r = requests_for(requests, "register", ["email", "full_name", "address"])
    norm = r.select("seq", "ts", F.coalesce(normalise_email("email"), F.lit("")).alias("email"),
                    strip_or_empty("full_name").alias("full_name"), strip_or_empty("address").alias("address"))
    errors = F.array_compact(F.array(
        F.when(~F.col("email").contains("@"), F.lit(EMAIL_NEEDS_AT)),
        F.when(F.col("full_name") == "", F.lit(NAME_REQUIRED)),
        F.when(F.col("address") == "", F.lit(ADDRESS_REQUIRED))))
    checked = norm.withColumn("errors", errors)
    valid = checked.filter(F.size("errors") == 0)
    # The earliest valid request per e-mail wins, unless a member already holds the e-mail exactly.
    winners = (valid.groupBy("email").agg(F.min("seq").alias("seq"))
               .join(members.select("email"), "email", "left_anti")
               .select("seq", F.lit(True).alias("_wins")))
    decided = checked.join(winners, "seq", "left").withColumn(
        "errors", F.when((F.size("errors") == 0) & F.col("_wins").isNull(), F.array(F.lit(EMAIL_REGISTERED)))
        .otherwise(F.col("errors")))
    created = assign_dense_ids(decided.filter(F.col("_wins")), [F.col("seq")], current_max(members, "id"),
                               "user_id").select("seq", "user_id")
    outcomes = (decided.join(created, "seq", "left")
                .select("seq", F.when(F.col("user_id").isNotNull(), F.lit("created")).otherwise(F.lit("rejected"))
                        .alias("status"), F.col("errors").cast("array<string>").alias("errors"), "user_id",
                        "email", "full_name", "address"))
    new_members = (outcomes.filter(F.col("status") == "created").join(decided.select("seq", "ts"), "seq")
                   .select(F.col("user_id").alias("id"), "email", "full_name", "address",
                           F.lit("").alias("password_hash"), F.col(created_at_col).alias("created_at"),
                           F.lit(None).cast("array<int>").alias("cart"),
                           F.lit(None).cast("array<int>").alias("purchases")))
    balances = account_balance.unionByName(
        new_members.select(F.col("id").alias("user_id"), F.lit(0).cast("long").alias("balance_cents")))
    return RegistrationResult(outcomes, members.unionByName(new_members), balances)


_PROFILE_SCHEMA = StructType([
    StructField("seq", LongType()), StructField("user_id", LongType()), StructField("status", StringType()),
    StructField("error", StringType()), StructField("email", StringType()), StructField("full_name", StringType()),
    StructField("address", StringType()),
])


def _profile_start(row):
    return {"email": row["m_email"], "full_name": row["m_full_name"], "address": row["m_address"]}


def _profile_step(state, row):
    e, fn, ad = row["new_email"], row["new_full_name"], row["new_address"]
    error = None
    if e is not None and "@" not in e:
        error = EDIT_NEEDS_AT
    elif e is not None and e != state["email"] and row["in_use"]:
        error = EMAIL_IN_USE
    elif fn is not None and fn == "":
        error = NAME_EMPTY
    elif ad is not None and ad == "":
        error = ADDRESS_EMPTY
    if error is None:
        state = {"email": e if e is not None else state["email"],
                 "full_name": fn if fn is not None else state["full_name"],
                 "address": ad if ad is not None else state["address"]}
    out = {"seq": row["seq"], "user_id": row["user_id"], "status": "rejected" if error else "updated",
           "error": error, **state}
    return state, [out]


@dataclass
class ProfileResult:
    outcomes: DataFrame   # seq, user_id, status, error, email, full_name, address
    members: DataFrame    # the new member table


def update_profiles(requests: DataFrame, members: DataFrame) -> ProfileResult:
    """Apply partial profile updates per member in seq order.

    Whether an e-mail is in use is decided for all requests at once: a claim is
    blocked by any other starting holder, or by an earlier first valid claim of
    another member. When a member's starting e-mail has no exact duplicate, an
    in-use e-mail can never be their current one, so every request's outcome is
    fixed row by row, and the member's state after it is the last accepted value
    of each field (`running_last`, spread over tasks even for a hot member). Only
    members whose starting e-mail another member also holds go through the fold.
    """
    r = requests_for(requests, "update_profile", ["user_id", "email", "full_name", "address"])
    req = r.select("seq", "user_id", normalise_email("email").alias("new_email"),
                   strip("full_name").alias("new_full_name"), strip("address").alias("new_address"))
    m = members.select(F.col("id").alias("user_id"), F.col("email").alias("m_email"),
                       F.col("full_name").alias("m_full_name"), F.col("address").alias("m_address"))
    known = req.join(m, "user_id")
    # Holders of each e-mail at the start; a claim is blocked by any holder other than the claimant.
    holders = members.groupBy(F.col("email").alias("new_email")).agg(
        F.count(F.lit(1)).alias("_holders"), F.min("id").alias("_holder"))
    claims = known.filter(F.col("new_email").isNotNull()).join(holders, "new_email", "left").withColumn(
        "_blocked", F.coalesce((F.col("_holders") > 1) | (F.col("_holder") != F.col("user_id")), F.lit(False)))
    statically_ok = (F.col("new_email").contains("@")
                     & F.coalesce(F.col("new_full_name") != "", F.lit(True))
                     & F.coalesce(F.col("new_address") != "", F.lit(True)))
    first_claim = (claims.filter(statically_ok & ~F.col("_blocked"))
                   .groupBy("new_email").agg(F.min_by("user_id", "seq").alias("_claimer"),
                                             F.min("seq").alias("_claim_seq")))
    flagged = (claims.join(first_claim, "new_email", "left")
               .select("seq", (F.col("_blocked") | (F.col("_claim_seq") < F.col("seq"))
                               & (F.col("_claimer") != F.col("user_id"))).alias("_in_use")))
    ready = (known.join(flagged, "seq", "left")
             .withColumn("in_use", F.coalesce("_in_use", F.lit(False))).drop("_in_use"))
    shared = (members.groupBy("email").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
              .join(members.select("email", F.col("id").alias("user_id")), "email").select("user_id"))

    e, fn, ad = F.col("new_email"), F.col("new_full_name"), F.col("new_address")
    error = (F.when(e.isNotNull() & ~e.contains("@"), F.lit(EDIT_NEEDS_AT))
             .when(e.isNotNull() & F.col("in_use"), F.lit(EMAIL_IN_USE))
             .when(fn.isNotNull() & (fn == ""), F.lit(NAME_EMPTY))
             .when(ad.isNotNull() & (ad == ""), F.lit(ADDRESS_EMPTY)))
    decided = ready.join(shared, "user_id", "left_anti").withColumn("error", error).select(
        "seq", "user_id", "error", "m_email", "m_full_name", "m_address",
        *[F.when(F.col("error").isNull(), F.col(f"new_{c}")).alias(c) for c in ("email", "full_name", "address")])
    current = running_last(decided, "user_id", "seq", ["email", "full_name", "address"])
    relational = current.select(
        "seq", "user_id", F.when(F.col("error").isNull(), F.lit("updated")).otherwise(F.lit("rejected")).alias("status"),
        "error", *[F.coalesce(F.col(c), F.col(f"m_{c}")).alias(c) for c in ("email", "full_name", "address")])
    folded = fold_by_key(ready.join(shared, "user_id", "left_semi"), ["user_id"], ["seq"], _profile_start,
                         _profile_step, _PROFILE_SCHEMA)
    missing = (req.join(m, "user_id", "left_anti")
               .select("seq", "user_id", F.lit("not_found").alias("status"), F.lit(None).cast("string").alias("error"),
                       F.lit(None).cast("string").alias("email"), F.lit(None).cast("string").alias("full_name"),
                       F.lit(None).cast("string").alias("address")))
    outcomes = relational.unionByName(folded).unionByName(missing).checkpoint(eager=True)
    final = (outcomes.filter(F.col("status") == "updated").groupBy("user_id")
             .agg(F.max_by(F.struct("email", "full_name", "address"), "seq").alias("s")))
    new_members = (members.join(final.withColumnRenamed("user_id", "id"), "id", "left")
                   .select("id", F.coalesce("s.email", "email").alias("email"),
                           F.coalesce("s.full_name", "full_name").alias("full_name"),
                           F.coalesce("s.address", "address").alias("address"),
                           "password_hash", "created_at", "cart", "purchases"))
    return ProfileResult(outcomes, new_members)


# Jobs over a folder of tables --------------------------------------------------------------

def register_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply the log's sign-ups; publish the member and balance rows to append, and the outcomes."""
    t = load_tables(spark, root)
    res = register_users(t.requests, t.members, t.account_balance)
    out = publish_tables(spark, {"outcomes": res.outcomes,
                                 "members_append": res.members.join(t.members.select("id"), "id", "left_anti"),
                                 "account_balance_append": res.account_balance.join(
                                     t.account_balance.select("user_id"), "user_id", "left_anti")})
    return out["outcomes"]


def update_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply the log's profile edits; publish the new member table and the outcomes."""
    t = load_tables(spark, root)
    res = update_profiles(t.requests, t.members)
    out = publish_tables(spark, {"outcomes": res.outcomes, "members": res.members})
    return out["outcomes"]


# Reference SQL (DuckDB, tables as views) for the tests --------------------------------------

REGISTER_USERS_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, email, full_name, address FROM requests WHERE action = 'register'),
n AS (
  SELECT seq, lower(regexp_replace(coalesce(email, ''), '^\\s+|\\s+$', '', 'g')) AS email,
         regexp_replace(coalesce(full_name, ''), '^\\s+|\\s+$', '', 'g') AS full_name,
         regexp_replace(coalesce(address, ''), '^\\s+|\\s+$', '', 'g') AS address
  FROM r
), e AS (
  SELECT *, list_filter([CASE WHEN NOT contains(email, '@') THEN 'email must contain @' END,
                         CASE WHEN full_name = '' THEN 'full_name is required' END,
                         CASE WHEN address = '' THEN 'address is required' END], lambda x: x IS NOT NULL) AS errs
  FROM n
), w AS (
  SELECT email, min(seq) AS seq FROM e
  WHERE len(errs) = 0 AND email NOT IN (SELECT email FROM members) GROUP BY 1
), d AS (SELECT e.*, w.seq IS NOT NULL AS wins FROM e LEFT JOIN w USING (seq))
SELECT seq, CASE WHEN wins THEN 'created' ELSE 'rejected' END AS status,
       CASE WHEN len(errs) = 0 AND NOT wins THEN ['email already registered'] ELSE errs END AS errors,
       CASE WHEN wins THEN (SELECT max(id) FROM members) + row_number() OVER (PARTITION BY wins ORDER BY seq) END
         AS user_id,
       email, full_name, address
FROM d
"""
