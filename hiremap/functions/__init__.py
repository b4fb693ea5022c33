"""Native column expressions: text cleaning, codes, dates and salaries."""

from hiremap.functions.dates import month_start, utc_date, week_start, whole_days_between
from hiremap.functions.salary import salary_struct
from hiremap.functions.text import (
    canonical_code,
    canonical_naf,
    clean_identifier,
    clean_label,
    clean_label_folded,
    company_name_key,
    fold_accents,
    trimmed_or_null,
)

__all__ = [
    "canonical_code",
    "canonical_naf",
    "clean_identifier",
    "clean_label",
    "clean_label_folded",
    "company_name_key",
    "fold_accents",
    "month_start",
    "salary_struct",
    "trimmed_or_null",
    "utc_date",
    "week_start",
    "whole_days_between",
]
