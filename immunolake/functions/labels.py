"""Display labels the dashboard shows beside its charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def peak_label(peak_cases: Column) -> Column:
    """Whole number with comma thousands separators, then ' Peak' (1,240 Peak)."""
    return F.concat(F.format_number(peak_cases, 0), F.lit(" Peak"))


def percent_label(value: Column) -> Column:
    """One decimal, half-even on the exact binary value, then '%' (80.2%).

    ``format_number`` rounds the double's exact value half-even; its grouping
    separators are removed because a percentage label carries none.
    """
    return F.concat(F.regexp_replace(F.format_number(value, 1), ",", ""), F.lit("%"))


def cases_series_label(country: Column) -> Column:
    return F.concat(country, F.lit(" (Cases)"))


def coverage_series_label(country: Column, vax_name: Column) -> Column:
    return F.concat(country, F.lit(" ("), vax_name, F.lit(" %)"))
