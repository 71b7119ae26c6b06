"""One name for every spelling of an agency, destination or activation condition."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mailpulse.functions import WHITESPACE
from mailpulse.sources.schema import DEFAULT_COLUMNS, ContactColumns


@F.pandas_udf(StringType())
def caseless(text: pd.Series) -> pd.Series:
    """Equal for two texts exactly if they are a canonical caseless match in Unicode's sense."""
    return text.map(lambda t: unicodedata.normalize("NFD", unicodedata.normalize("NFD", t).casefold()))


def unify_dimension_spellings(df: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per field and value as typed, the name to show for it.

    Values name the same thing if they differ only in case, in how accents
    are composed or in surrounding whitespace; the most frequent spelling is
    the name, of equally frequent ones the first by code point. Missing and
    blank values are left out. Columns: field, value, name, value_rows and
    name_rows.

    Rows are counted per value before anything else, so the Unicode rules,
    which Spark lacks, and the windows see every distinct value once. A
    window holds the spellings of one name.
    """
    fields = [cols.agency, cols.destination, cols.condition]
    pairs = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f"`{f}`").cast("string").alias("value")) for f in fields))
    counted = df.select(F.inline(pairs)).groupBy("field", "value").agg(F.count(F.lit(1)).alias("value_rows"))
    spelt = counted.withColumn("spelling", F.btrim("value", F.lit(WHITESPACE))).where("spelling <> ''")
    name = Window.partitionBy("field", "same")
    spelling_rows = F.sum("value_rows").over(Window.partitionBy("field", "same", "spelling"))
    most_used = name.orderBy(F.desc("spelling_rows"), "spelling")
    return spelt.withColumn("same", caseless("spelling")).withColumn("spelling_rows", spelling_rows).select(
        "field", "value", F.first("spelling").over(most_used).alias("name"), "value_rows",
        F.sum("value_rows").over(name).alias("name_rows"),
    )
