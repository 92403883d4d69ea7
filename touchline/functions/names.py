"""Name normalisation for matching players across sources.

The sources spell the same person differently: accents lost, upper case,
doubled or outer spaces, and UTF-8 text that was decoded as Latin-1
(`JosÃ©` for `José`). Unicode decomposition is not among Spark's built-in
functions, so the normalisation runs as a vectorised (Arrow-batched) pandas
UDF; it is applied to the player tables, one value per player.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.shipping import ship_to_workers


def repair_mojibake(text: str) -> str:
    """Undo UTF-8 read as Latin-1, when the text is exactly such a misreading."""
    if all(ord(ch) < 0x100 for ch in text):
        try:
            fixed = text.encode("latin-1").decode("utf-8")
        except UnicodeDecodeError:
            return text
        return fixed
    return text


def normalise_name_text(text: str | None) -> str | None:
    """Matching form of a name: repaired, unaccented, case-folded, spaced once."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", repair_mojibake(text))
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.casefold().split())


@F.pandas_udf(T.StringType())
def _normalise_names(names: pd.Series) -> pd.Series:
    return names.map(normalise_name_text, na_action="ignore")


def normalised_name(c: Column) -> Column:
    """Column form of `normalise_name_text`.

    Marked nondeterministic so that Spark normalises a name once instead of
    copying the call into filters on its result.
    """
    ship_to_workers()
    return _normalise_names.asNondeterministic()(c)
