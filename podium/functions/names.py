"""Name keys for matching people across spellings.

Spark has no built-in Unicode normalisation or full case folding, so the key
is a small vectorised pandas UDF: NFC, ``str.casefold`` (so 'ß' matches
'SS'), outer spaces removed and inner runs of spaces collapsed.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SPACES = re.compile(" +")


def name_key_py(s):
    if s is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFC", s).casefold().strip(" "))


@F.pandas_udf(StringType())
def name_key(s: pd.Series) -> pd.Series:
    return s.map(name_key_py, na_action="ignore")


def letters_key_py(s):
    """Letters and digits only, without case and accents."""
    if s is None:
        return None
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", s).casefold())
    return "".join(c for c in folded if unicodedata.category(c)[0] in "LN")


@F.pandas_udf(StringType())
def letters_key(s: pd.Series) -> pd.Series:
    return s.map(letters_key_py, na_action="ignore")
