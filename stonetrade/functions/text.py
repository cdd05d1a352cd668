"""Name normalization for matching spelling variants."""

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def plain_form(name: Column) -> Column:
    """Normalize a name by stripping accents, lowercasing, and collapsing and trimming whitespace.

    Spark has no built-in Unicode decomposition, so this uses a pandas UDF. Apply it to distinct
    names rather than to every record.
    """
    return F.pandas_udf(_normalize_names, "string")(name)


def _normalize_names(names: pd.Series) -> pd.Series:
    return names.map(_normalize_name, na_action="ignore")


def _normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name)
    unaccented = "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )
    return " ".join(unaccented.lower().split())
