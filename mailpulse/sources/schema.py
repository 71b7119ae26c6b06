"""Column mapping of a contact source, its checks and the fixed output schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class ContactColumns:
    """Which source column plays which role.

    ``opens`` and ``clicks`` may be ``None`` when the source has no such
    counter; it then reads as zero. Names are used exactly, spaces included.
    """

    email: str = "Email"
    created: str = "Fecha_de_creacion"
    opens: str | None = "opens"
    clicks: str | None = "clicks"
    agency: str = "agency"
    destination: str = "Destination"
    condition: str = "condactivacion"
    locator: str = "Localizador"

    @property
    def dimensions(self) -> tuple[str, str, str, str]:
        return (self.agency, self.destination, self.condition, self.locator)


DEFAULT_COLUMNS = ContactColumns()

# The all-text file export names its creation column differently.
IMPORT_COLUMNS = ContactColumns(created="Referido_en_fecha")


class MissingColumnsError(ValueError):
    """A source lacks a configured column; the message lists what it has."""


def require_columns(df: DataFrame, names: list[str] | tuple[str, ...]) -> DataFrame:
    """Return ``df`` unchanged if it has every named column, else fail.

    The check reads only the schema, so it fails before any row is read.
    Names are compared exactly, case included.
    """
    have = list(df.columns)
    missing = [n for n in names if n not in have]
    if missing:
        raise MissingColumnsError(
            f"missing column(s) {missing}; the source has columns {have}"
        )
    return df


def require_contact_columns(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Fail unless the email and creation-date columns exist."""
    return require_columns(df, [cols.email, cols.created])


def column_presence(
    sources: dict[str, DataFrame], cols: ContactColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """One row per source and role (email, date): whether the column exists."""
    spark = next(iter(sources.values())).sparkSession
    rows = []
    for table_name, df in sources.items():
        have = set(df.columns)
        for role, name in (("email", cols.email), ("date", cols.created)):
            rows.append((table_name, role, name, name in have))
    schema = StructType(
        [
            StructField("table_name", StringType(), False),
            StructField("role", StringType(), False),
            StructField("column_name", StringType(), False),
            StructField("present", BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def project_contacts(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Select the configured columns under their role names.

    Output columns: email, created_at, opens, clicks. A counter that is not
    configured (or absent from the source) reads as 0.0 on every row.
    """
    require_contact_columns(df, cols)

    def counter(name: str | None, role: str):
        if name and name in df.columns:
            return F.col(f"`{name}`").alias(role)
        return F.lit(0.0).alias(role)

    return df.select(
        F.col(f"`{cols.email}`").alias("email"),
        F.col(f"`{cols.created}`").alias("created_at"),
        counter(cols.opens, "opens"),
        counter(cols.clicks, "clicks"),
    )


# Fixed schemas of the published tables.
DAILY_MEASURES = [
    "total_rows",
    "with_email",
    "valid_emails",
    "invalid_emails",
    "duplicates_extra_rows",
    "unique_valid_emails",
    "sendable_emails",
    "total_opens",
    "total_clicks",
]

DAILY_SCHEMA = StructType(
    [StructField("metric_date", DateType(), True)]
    + [StructField(m, LongType(), True) for m in DAILY_MEASURES[:7]]
    + [StructField(m, DoubleType(), True) for m in DAILY_MEASURES[7:]]
)

DOMAINS_SCHEMA = StructType(
    [
        StructField("metric_date", DateType(), True),
        StructField("domain", StringType(), True),
        StructField("cnt", LongType(), True),
    ]
)

HISTORY_SCHEMA = StructType(
    [
        StructField("email", StringType(), True),
        StructField("occurrences", LongType(), True),
        StructField("first_seen", DateType(), True),
        StructField("last_seen", DateType(), True),
    ]
)

AUDIT_COLUMNS = [
    StructField("created_at", TimestampNTZType(), True),
    StructField("updated_at", TimestampNTZType(), True),
]


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` cast to their types.

    Columns the frame lacks come back as typed NULLs.
    """
    have = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
