"""Loading the all-text contact export as typed contact rows, with a quarantine for unreadable dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.functions import WHITESPACE
from mailpulse.sources.schema import IMPORT_COLUMNS, ContactColumns, require_contact_columns
from mailpulse.sources.store import TableStore, new_version

CONTACTS, QUARANTINE = "contacts", "quarantine"

_DATE = r"\A(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})"
_TIME = r"(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?(?:Z|[+-]\d{2}:\d{2})?)?\z"


def written_time(text: Column) -> tuple[Column, Column]:
    """The wall-clock time that a text spells, and the problem if it spells none.

    Dates are ``YYYY-MM-DD`` or, day first, ``DD/MM/YYYY``, alone or with
    ``HH:MM``, seconds, a fraction and an offset, which is not applied.
    Problems: missing (NULL or blank), impossible (no such day or time) and
    unreadable (any other text).
    """
    t = F.btrim(text, F.lit(WHITESPACE))
    day_first = F.concat_ws("-", F.substring(t, 7, 4), F.substring(t, 4, 2), F.substring(t, 1, 2))
    day = F.when(F.substring(t, 3, 1) == "/", day_first).otherwise(F.substring(t, 1, 10))
    clock = F.regexp_extract(t, r"\A.{10}[ T](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)", 1)
    clock = F.when(clock == "", "00:00:00").when(F.length(clock) == 5, F.concat(clock, F.lit(":00"))).otherwise(clock)
    time = F.concat_ws(" ", day, clock).try_cast("timestamp_ntz")
    accepted = t.rlike(_DATE + _TIME)
    time = F.when(accepted & ~day.startswith("0000"), time)
    problem = F.when(F.coalesce(t, F.lit("")) == "", "missing").when(~accepted, "unreadable").when(time.isNull(), "impossible")
    return time, problem


def typed_contacts(df: DataFrame, created: str = "Fecha_de_creacion", cols: ContactColumns = IMPORT_COLUMNS) -> DataFrame:
    """``df`` with the text creation column replaced by the timestamp ``created``, and ``problem``.

    The original text stays as the last column, ``created_text``. Fails
    before any row is read if the email or date column is missing.
    """
    require_contact_columns(df, cols)
    text = F.col(f"`{cols.created}`")
    time, problem = written_time(text)
    kept = [time.alias(created) if c == cols.created else F.col(f"`{c}`") for c in df.columns]
    return df.select(*kept, problem.alias("problem"), text.alias("created_text"))


def load_contact_export(df: DataFrame, store: TableStore, cols: ContactColumns = IMPORT_COLUMNS) -> DataFrame:
    """Publish the readable rows as ``contacts`` and the others, with text and problem, as ``quarantine``.

    Both tables appear together. Returns the rows of both, repeats kept,
    with a NULL ``problem`` for those that were readable.
    """
    typed, version = typed_contacts(df, cols=cols), new_version()
    store.write(version, CONTACTS, typed.where("problem IS NULL").drop("problem", "created_text"))
    store.write(version, QUARANTINE, typed.where("problem IS NOT NULL"))
    store.replace(version)
    contacts, quarantine = (store.read(name, version=version) for name in (CONTACTS, QUARANTINE))
    return contacts.withColumn("problem", F.lit(None).cast("string")).unionByName(quarantine.drop("created_text"))
