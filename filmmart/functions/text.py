"""Normalized match keys for detecting duplicate titles and names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from filmmart.schemas import TEXT


def normalize_unicode(text: Column, form: str) -> Column:
    """Convert ``text`` to a Unicode normalization form such as ``NFC``.

    Spark has no built-in function for this. ASCII is the same in every form, so only non-ASCII
    strings are sent to the pandas UDF.
    """

    @F.pandas_udf(TEXT)
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.str.normalize(form)

    is_ascii = F.octet_length(text) == F.length(text)
    return F.coalesce(normalize(F.when(~is_ascii, text)), text)


def title_key(title: Column) -> Column:
    """Normalize a title's case, spacing and Unicode form, preserving accents and punctuation."""
    return F.regexp_replace(
        F.trim(F.lower(normalize_unicode(title, "NFC"))), " {2,}", " "
    )


def name_key(name: Column) -> Column:
    """Normalize a person's name: case, spacing, punctuation, Latin accents and "Last, First" order.

    Combining marks in other scripts are preserved because they distinguish different letters.
    """
    case_folded = F.upper(normalize_unicode(name, "NFKD"))
    unaccented = F.regexp_replace(case_folded, r"(?<=\p{IsLatin})\p{M}+|['’]", "")
    reordered = F.regexp_replace(
        unaccented, r"\A([^,]++),(?!\s*[JS]R\b)([^,]++)\z", "$2 $1"
    )
    return F.lower(F.trim(F.regexp_replace(reordered, r"[\p{P}\p{Z}\s]+", " ")))
