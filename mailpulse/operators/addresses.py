"""Jobs on the addresses themselves: mailing lists, misspelt domains, repairs and bookings out of reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.functions import WHITESPACE, email_key, is_valid_email
from mailpulse.operators.prepare import classify
from mailpulse.sources.schema import DEFAULT_COLUMNS, ContactColumns
from mailpulse.sources.workspace import cut_lineage

# Parts before the @ that name a function and not a person.
ROLE_NAMES = ("info", "noreply")


def sendable_contacts(
    df: DataFrame,
    roles: tuple[str, ...] = ROLE_NAMES,
    cols: ContactColumns = DEFAULT_COLUMNS,
    loaded_column: str = "loaded_at",
) -> DataFrame:
    """Every valid address once, with its number of rows and the booking of its latest row.

    Addresses whose whole part before the @ is one of ``roles`` are left out.
    The latest row has the greatest creation time, then load time, locator,
    agency, destination and stage; NULL is below every value.
    """
    order = [cols.created, loaded_column, cols.locator, cols.agency, cols.destination, cols.condition]
    c = classify(df, cols).where(F.col("valid") & ~F.substring_index("key", "@", 1).isin(*roles))
    latest = F.max(F.struct(*(F.col(f"`{name}`").alias(f"v{i}") for i, name in enumerate(order)))).alias("latest")
    best = c.groupBy(F.col("key").alias("email")).agg(F.count(F.lit(1)).alias("occurrences"), latest)
    return best.select(
        "email", "occurrences", F.col("latest.v3").alias("agency"), F.col("latest.v4").alias("Destination"),
        F.col("latest.v5").alias("condactivacion"), F.col("latest.v2").alias("Localizador"),
        F.col("latest.v0").alias("Fecha_de_creacion"),
    )


def unreachable_bookings(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Bookings none of whose rows has a valid address, with the agencies to ask.

    Rows without a locator belong to no booking. Rows are first added up per
    booking and agency, so that a locator shared by very many rows is spread.
    """
    locator, agency = F.col(f"`{cols.locator}`"), F.col(f"`{cols.agency}`")
    c = classify(df, cols).where(locator != "")
    per_agency = c.groupBy(locator.alias("Localizador"), agency.alias("agency")).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(~F.col("present")).alias("empty"),
        F.count_if("valid").alias("valid"),
        F.max(F.col(f"`{cols.created}`")).alias("last_created"),
    )
    bookings = per_agency.groupBy("Localizador").agg(
        F.sum("contacts").alias("contact_count"),
        F.sum("empty").alias("empty_count"),
        F.sum("valid").alias("valid"),
        F.sort_array(F.collect_set("agency")).alias("agencies"),
        F.max("last_created").alias("last_created"),
    )
    return bookings.where("valid = 0").select(
        "Localizador", "contact_count", "empty_count", (F.col("contact_count") - F.col("empty_count")).alias("invalid_count"),
        "agencies", "last_created",
    )


def misspelt_domains(
    df: DataFrame, min_share: float = 0.01, max_distance: int = 2, cols: ContactColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Domains within a few typing errors of a popular one, and what a correction would reach.

    A domain is popular if it holds at least ``min_share`` of the valid rows;
    so there are at most 1 / ``min_share`` of them, and only that list is
    broadcast. Of the nearest popular domains, the one with more rows is
    suggested, then the first by code point. known_emails counts the misspelt
    addresses that also occur with the suggested domain.
    """
    valid = classify(df, cols).where("valid")
    keys = cut_lineage(valid.groupBy("key", "domain").agg(F.count(F.lit(1)).alias("rows")))
    domains = keys.groupBy("domain").agg(F.sum("rows").alias("valid_rows"), F.count(F.lit(1)).alias("emails"))
    total = keys.agg(F.sum("rows")).first()[0] or 0
    is_popular = F.col("valid_rows") / F.lit(total) >= min_share
    popular = domains.where(is_popular).select(F.col("domain").alias("_to"), F.col("valid_rows").alias("_to_rows"))
    near = (
        domains.where(~is_popular)
        .join(F.broadcast(popular), F.levenshtein("domain", "_to", max_distance) >= 0)
        .withColumn("distance", F.levenshtein("domain", "_to"))
    )
    choice = F.min(F.struct("distance", (-F.col("_to_rows")).alias("rows"), "_to")).alias("best")
    suggested = near.groupBy("domain", "valid_rows", "emails").agg(choice).select(
        "domain", F.col("best._to").alias("suggested_domain"), F.col("best.distance").cast("int").alias("distance"),
        "valid_rows", "emails",
    )
    suggested = cut_lineage(suggested)
    fixed = keys.join(suggested.select("domain", "suggested_domain"), "domain").select(
        "domain", F.concat_ws("@", F.substring_index("key", "@", 1), "suggested_domain").alias("key")
    )
    known = fixed.join(keys.select("key"), "key", "left_semi").groupBy("domain").agg(F.count(F.lit(1)).alias("known_emails"))
    return suggested.join(known, "domain", "left").fillna(0, ["known_emails"])


# Characters without width that copying leaves in addresses: zero-width space and byte-order mark.
INVISIBLE = "\u200b\ufeff"


def repair_malformed_emails(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Addresses found inside malformed address text, and whether each is known from a valid row.

    Invisible characters are dropped, the text is cut at commas and
    semicolons, and each piece loses surrounding white space and trailing
    dots. Pieces that are then valid are recovered. One row per distinct text
    and address; text that yields none is left out.
    """
    c = classify(df, cols)
    malformed = c.where(F.col("present") & ~F.col("valid")).groupBy("clean").agg(F.count(F.lit(1)).alias("affected_rows"))
    pieces = F.split(F.translate("clean", INVISIBLE, ""), "[,;]")
    trimmed = F.transform(pieces, lambda p: F.rtrim(F.ltrim(p, F.lit(WHITESPACE)), F.lit(WHITESPACE + ".")))
    found = malformed.withColumn("_piece", F.explode(trimmed)).where(is_valid_email(F.col("_piece")))
    found = found.select(F.col("clean").alias("malformed"), email_key(F.col("_piece")).alias("email"), "affected_rows").distinct()
    known = c.where("valid").select(F.col("key").alias("email")).distinct().withColumn("known", F.lit(True))
    return found.join(known, "email", "left").select(
        "malformed", "email", "affected_rows", F.coalesce("known", F.lit(False)).alias("known")
    )
