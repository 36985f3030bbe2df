"""Normalised keys for the legend's free-text labels.

The legend spells one substance several ways ('Ozone ', 'OZONE', 'PM 10') and
writes micrograms with the micro sign, the Greek mu or plain 'u'. Spark has no
Unicode normalisation function, so these keys run as Arrow-batched pandas UDFs
over the (small) legend; everything downstream stays in the JVM.
"""

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship these helpers to the Python workers by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _substance(v: str) -> str:
    return "".join(unicodedata.normalize("NFKC", v).lower().split())


def _unit(v: str) -> str:
    return unicodedata.normalize("NFKC", v).lower().replace("μ", "u")


def _station(v: str) -> str:
    return " ".join(unicodedata.normalize("NFC", v).split()).lower()


def _substance_series(s: pd.Series) -> pd.Series:
    return s.map(_substance, na_action="ignore")


def _unit_series(s: pd.Series) -> pd.Series:
    return s.map(_unit, na_action="ignore")


def _station_series(s: pd.Series) -> pd.Series:
    return s.map(_station, na_action="ignore")


def substance_key(label: Column) -> Column:
    """NFKC form, lower-cased, all white space removed: 'PM 10' -> 'pm10'."""
    return F.pandas_udf(_substance_series, "string")(label)


def unit_key(label: Column) -> Column:
    """NFKC form, lower-cased, Greek mu as 'u': 'µg/m³' -> 'ug/m3'."""
    return F.pandas_udf(_unit_series, "string")(label)


def station_key(name: Column) -> Column:
    """NFC form, trimmed, white-space runs collapsed to one space, lower-cased."""
    return F.pandas_udf(_station_series, "string")(name)
