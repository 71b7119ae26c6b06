"""Twelve hand-made contact rows with hand-computed expectations.

All addresses are made up for the tests and use reserved example domains.
"""

import datetime as dt

from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

CONTACT_SCHEMA = StructType(
    [
        StructField("Email", StringType()),
        StructField("agency", StringType()),
        StructField("Destination", StringType()),
        StructField("condactivacion", StringType()),
        StructField("Localizador", StringType()),
        StructField("Fecha_de_creacion", TimestampNTZType()),
        StructField("opens", StringType()),
        StructField("clicks", StringType()),
    ]
)


def _ts(day: str, hm: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day} {hm}")


# id -> row; ids are only used to name rows in expectations.
ROWS = {
    1: ("ana@example.com", "BDR_NORTH", "Cancún", "prearrival", "L1", _ts("2025-09-01", "08:00"), "2", "1"),
    2: (" ANA@Example.com ", "BDR_NORTH", "Cancún", "prearrival", "L1", _ts("2025-09-01", "09:00"), "1", None),
    3: ("o'neil+x@mail.example.org", "WEB", "CANCÚN", "poststay", "L2", _ts("2025-09-01", "10:00"), "n/a", "0"),
    4: ("", "WEB", "Tulum", "prearrival", "L3", _ts("2025-09-01", "11:00"), None, None),
    5: (None, None, "Tulum", "prearrival", "L4", _ts("2025-09-01", "12:00"), "3", "1"),
    6: ("bad@example", "WEB", "Tulum", "poststay", "L5", _ts("2025-09-02", "00:00"), "0", "0"),
    7: ("ana@example.com", "WEB", "Tulum", "poststay", "L6", _ts("2025-09-02", "00:00"), "1", "1"),
    8: ("\tbo@example.net\xa0", None, "Tulum", "poststay", "L7", _ts("2025-09-02", "15:30"), "1.5", "NaN"),
    9: ("   ", "WEB", "Tulum", "poststay", "L8", _ts("2025-09-02", "16:00"), None, None),
    10: ("cy@example.net", "WEB", "Tulum", "prearrival", "L9", None, "5", "5"),
    11: ("ANA@example.com", "BDR_NORTH", "Cancún", "prearrival", "L1", _ts("2025-09-01", "13:00"), "0", "0"),
    12: ("di@example.org", "BDR_NORTH", "Cancún", "prearrival", "L10", _ts("2025-10-01", "07:00"), "4", "2"),
}


def contacts(spark):
    return spark.createDataFrame(list(ROWS.values()), CONTACT_SCHEMA)


def ids_of(df) -> list[int]:
    """Ids of the golden rows in ``df`` (matched on locator and creation time)."""
    index = {(r[4], r[5], r[0]): i for i, r in ROWS.items()}
    return sorted(index[(r.Localizador, r.Fecha_de_creacion, r.Email)] for r in df.collect())
