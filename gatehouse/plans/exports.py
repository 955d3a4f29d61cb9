"""Export jobs: contacts as CRM bulk parts, marketing items, ad audiences, app members and groups."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators import payloads
from gatehouse.operators.tables import materialize, shared_folder
from gatehouse.plans.common import landed
from gatehouse.sources.files import write_text_parts

# Batch sizes the receiving APIs accept.
MARKETING_BATCH = 9_500
AUDIENCE_BATCH = 5_000
MEMBER_BATCH = 25
GROUP_BATCH = 99
# Session id of the audience replace run.
AUDIENCE_SESSION = 1735689600


BULK_FIELDS = ["fan_id", "email", "first_name", "last_name", "member_since", "updated_at"]


def crm_bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts as CRM bulk-upsert CSV lines (upsert keyed on fan_id as external id), in at most six parts.

    The lines are written once; each part becomes one CSV file with the
    header line first and LF endings, and the rows are returned read back.
    """
    contacts = landed(spark, data_dir, "fan_contacts")
    rows = materialize(payloads.bulk_csv_rows(contacts, "fan_id", BULK_FIELDS, zoned=("updated_at",),
                                              naive=("member_since",)), "bulk-lines")
    folder = f"{shared_folder(spark)}/exports/{uuid.uuid4().hex}/fan_contacts_upsert"
    write_text_parts(rows, "part", "line", "fan_id", folder, header=",".join(BULK_FIELDS))
    return rows


def marketing_items_export(spark: SparkSession, data_dir: str) -> DataFrame:
    contacts = landed(spark, data_dir, "fan_contacts").where(F.col("opt_in"))
    return payloads.json_item_batches(contacts, "fan_id", ["fan_id", "email", "first_name", "last_name",
                                                           "updated_at"], MARKETING_BATCH, zoned=("updated_at",))


def audience_export(spark: SparkSession, data_dir: str) -> DataFrame:
    contacts = landed(spark, data_dir, "fan_contacts")
    return payloads.audience_batches(contacts, "fan_id", ["email", "phone"], AUDIENCE_BATCH, AUDIENCE_SESSION)


# Service representative fields as the game-day app names them.
REPRESENTATIVE = {"fullName": "service_rep_name", "emailAddress": "service_rep_email",
                  "phoneNumber": "service_rep_phone"}


def member_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    contacts = landed(spark, data_dir, "fan_contacts")
    return payloads.member_batches(contacts, "fan_id", ["fan_id", "email", "first_name", "last_name"],
                                   REPRESENTATIVE, "serviceRepresentative", MEMBER_BATCH)


def group_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses per interest group in batches of 99, ordered by fan id within the group."""
    contacts = landed(spark, data_dir, "fan_contacts").where(F.col("email").isNotNull())
    members = contacts.select("fan_id", "email", F.explode(F.array_distinct("interests")).alias("group_name"))
    return payloads.group_batches(members, "fan_id", "group_name", "email", GROUP_BATCH)


_ISO = "strftime({c}, '%Y-%m-%dT%H:%M:%S.%f')"


def _csv(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '[,\"\\r\\n]') THEN '\"' || replace({c}, '\"', '\"\"') || '\"' "
            f"ELSE {c} END")


CRM_BULK_EXPORT_SQL = f"""
WITH c AS (SELECT *, row_number() OVER (ORDER BY fan_id) AS rn, count(*) OVER () AS n FROM fan_contacts),
v AS (SELECT rn, n, fan_id,
             coalesce(CAST(fan_id AS VARCHAR), '#N/A') AS a, coalesce(email, '#N/A') AS b,
             coalesce(first_name, '#N/A') AS c1, coalesce(last_name, '#N/A') AS d,
             coalesce({_ISO.format(c='member_since')}, '#N/A') AS e,
             coalesce({_ISO.format(c="(updated_at AT TIME ZONE 'UTC')")} || '+0000', '#N/A') AS f
      FROM c)
SELECT CAST(CASE WHEN n > 300000 THEN least((rn - 1) // (n // 6), 5) ELSE 0 END AS INTEGER) AS part, fan_id,
       concat_ws(',', {_csv('a')}, {_csv('b')}, {_csv('c1')}, {_csv('d')}, {_csv('e')}, {_csv('f')}) AS line
FROM v
"""
