"""Fan CRM vendor: activity searches (``{meta, data: [...]}``) and entity lists.

Records are in ``data`` when the body has it, else the body itself is the
record; they are flattened with ``.`` and birth dates that are not real
``yyyy-M-d`` dates in 1900 or later become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.clean import sanitize_birth_date, to_wall_clock
from gatehouse.functions.nested import flatten
from gatehouse.operators.pages import distinct_pages, latest_records, usable_pages

ACTIVITIES_FEED = "crm.activities"
ACTIVITY = ("activity_id bigint, fan_id bigint, activity_type string, created string, points int, "
            "fan struct<birth_date: string, city: string, country: string>")

FANS_FEED = "crm.fans"
FAN = ("fan_id bigint, email string, phone string, first_name string, last_name string, birth_date string, "
       "opt_in boolean, created string, address struct<postal_code: string>")
# Contact fields that the CRM owns; a contact's other fields are kept in the warehouse.
PROFILE = ("email", "phone", "first_name", "last_name", "birth_date", "postal_code", "opt_in", "updated_at")


def records_in_data_or_root(body, record_schema: str):
    """Records of ``data`` when present, else the whole body as one record."""
    data = F.get_json_object(body, "$.data")
    as_list = F.from_json(data, f"array<struct<{record_schema}>>")
    return F.when(data.isNotNull(), as_list).otherwise(F.array(F.from_json(body, record_schema)))


def activities(pages: DataFrame) -> DataFrame:
    """Activity records flattened with ``.``, birth dates sanitized, ``created`` as wall-clock time."""
    p = usable_pages(distinct_pages(pages), ACTIVITIES_FEED)
    recs = p.select(F.inline(records_in_data_or_root(F.col("body"), ACTIVITY)))
    flat = flatten(recs, sep=".")
    return flat.select(
        *[F.col(f"`{c}`") for c in flat.columns if c not in ("created", "fan.birth_date")],
        to_wall_clock("created").alias("created"),
        sanitize_birth_date(F.col("`fan.birth_date`")).alias("fan.birth_date"),
    ).select("activity_id", "fan_id", "activity_type", "created", "points", "`fan.birth_date`", "`fan.city`",
             "`fan.country`")


def profiles(pages: DataFrame, run_time) -> DataFrame:
    """The last landed profile of every fan, named as in the contacts table and stamped with the run time."""
    fans = latest_records(pages, FANS_FEED, FAN, "fan_id")
    return fans.select(
        "fan_id", "email", "phone", "first_name", "last_name",
        sanitize_birth_date("birth_date").alias("birth_date"),
        F.col("address.postal_code").alias("postal_code"), "opt_in",
        to_wall_clock("created").alias("member_since"),
        F.lit(run_time).cast("timestamp").alias("updated_at"))
