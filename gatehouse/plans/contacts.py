"""Jobs over CRM contacts: contract checks, column shaping and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.clean import sanitize_birth_date
from gatehouse.functions.nested import rename_reserved
from gatehouse.operators import contracts as C
from gatehouse.operators.contracts import Check, Contract
from gatehouse.operators.tables import Warehouse
from gatehouse.plans.common import landed

# Contacts must have a unique fan id, a plausible e-mail and a member-since time.
FAN_CONTACTS_CHECKED = Contract.of(
    "fan_id bigint, email string, member_since timestamp_ntz",
    not_null=("fan_id", "member_since"),
    unique=("fan_id",),
    checks=(Check("email_format", r"email IS NULL OR (email LIKE '%@%' AND NOT email RLIKE '\\s')"),),
)

# A file target for contacts: unlisted columns dropped, missing ones null-filled.
CONTACT_FILE = Contract.of("fan_id bigint, email string, loyalty_tier string, first_name string, last_name string")


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contract violation of the contacts table: ``(fan_id, check, value)``.

    Use :meth:`Contract.enforce` to fail a load on the first violation; this
    report lists them all so they can be stored before the job fails.
    """
    contacts = landed(spark, data_dir, "fan_contacts")
    return FAN_CONTACTS_CHECKED.violations(contacts, key="fan_id", value_of={"email_format": "email"})


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return CONTACT_FILE.conform(landed(spark, data_dir, "fan_contacts"), fill_missing=True)


def cast_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cast_strings(landed(spark, data_dir, "fan_contacts"), ["fan_id", "client_id", "postal_code"])


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.blank_to_null(landed(spark, data_dir, "fan_contacts"))


def fan_birth_dates_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    contacts = landed(spark, data_dir, "fan_contacts")
    return contacts.select("fan_id", sanitize_birth_date("birth_date").alias("birth_date"))


def storage_type_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored warehouse type per column of the sales and contacts tables."""
    rows = []
    for table, long_text, overrides in (("ticket_sales", ("order_note",), {"interests": "SUPER"}),
                                        ("fan_contacts", ("order_note",), {"interests": "SUPER"})):
        schema = landed(spark, data_dir, table).schema
        rows += [(table, c, t) for c, t in C.storage_types(schema, long_text, overrides)]
    return spark.createDataFrame(rows, "table_name string, column_name string, stored_type string")


def oversize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales values longer than ``VARCHAR(256)`` in UTF-8 bytes, which would fail a load."""
    return C.oversize_strings(landed(spark, data_dir, "ticket_sales"), key="sale_id")


ENFORCE_SCHEMA_SQL = r"""
SELECT fan_id, 'fan_id_not_null' AS "check", NULL AS value FROM fan_contacts WHERE fan_id IS NULL
UNION ALL
SELECT fan_id, 'member_since_not_null', NULL FROM fan_contacts WHERE member_since IS NULL
UNION ALL
SELECT fan_id, 'email_format', email FROM fan_contacts
WHERE email IS NOT NULL AND NOT (email LIKE '%@%' AND NOT regexp_matches(email, '[ \t\n\r\f\v]'))
UNION ALL
SELECT fan_id, 'fan_id_unique', CAST(fan_id AS VARCHAR) FROM fan_contacts
WHERE fan_id IN (SELECT fan_id FROM fan_contacts WHERE fan_id IS NOT NULL GROUP BY fan_id HAVING count(*) > 1)
"""

CONFORM_COLUMNS_SQL = """
SELECT fan_id, email, CAST(NULL AS VARCHAR) AS loyalty_tier, first_name, last_name FROM fan_contacts
"""

CAST_STRINGS_SQL = """
SELECT CAST(fan_id AS VARCHAR) AS fan_id, email, phone, first_name, last_name, birth_date, postal_code,
       CAST(client_id AS VARCHAR) AS client_id, service_rep_name, service_rep_email, service_rep_phone, opt_in,
       interests, member_since, updated_at
FROM fan_contacts
"""

BLANK_TO_NULL_SQL = """
SELECT fan_id, nullif(email, '') AS email, nullif(phone, '') AS phone, nullif(first_name, '') AS first_name,
       nullif(last_name, '') AS last_name, nullif(birth_date, '') AS birth_date,
       nullif(postal_code, '') AS postal_code, client_id, nullif(service_rep_name, '') AS service_rep_name,
       nullif(service_rep_email, '') AS service_rep_email, nullif(service_rep_phone, '') AS service_rep_phone,
       opt_in, interests, member_since, updated_at
FROM fan_contacts
"""

FAN_BIRTH_DATES_CLEAN_SQL = r"""
SELECT fan_id,
       CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             AND year(try_strptime(birth_date, '%Y-%m-%d')) >= 1900 THEN birth_date END AS birth_date
FROM fan_contacts
"""

OVERSIZE_STRINGS_SQL = """
SELECT sale_id, column_name, octets FROM (
    SELECT sale_id, unnest([
        {'column_name': 'sale_id', 'octets': octet_length(encode(sale_id))},
        {'column_name': 'status', 'octets': octet_length(encode(status))},
        {'column_name': 'event_code', 'octets': octet_length(encode(event_code))},
        {'column_name': 'section', 'octets': octet_length(encode(section))},
        {'column_name': 'row_name', 'octets': octet_length(encode(row_name))},
        {'column_name': 'seat', 'octets': octet_length(encode(seat))},
        {'column_name': 'price_code', 'octets': octet_length(encode(price_code))},
        {'column_name': 'channel', 'octets': octet_length(encode(channel))},
        {'column_name': 'order_note', 'octets': octet_length(encode(order_note))}
    ], recursive := true)
    FROM ticket_sales
) WHERE octets > 256
"""


def check_contacts(spark: SparkSession, data_dir: str, wh=None) -> DataFrame:
    """The failing form of the contract check: every violation is stored first, then the job raises.

    Returns the stored, empty violations table when the contacts pass.
    """
    wh = wh or Warehouse.open(spark)

    def store(violations):
        wh.replace("fan_contacts_violations", rename_reserved(violations))
        return wh.table("fan_contacts_violations")

    return FAN_CONTACTS_CHECKED.check_and_store(landed(spark, data_dir, "fan_contacts"), "fan_id", store,
                                                value_of={"email_format": "email"})
