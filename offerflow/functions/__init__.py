"""Column expressions: text cleaning, place keys, accent folding, casts."""

from offerflow.functions.casts import (is_iso_date_text, leading_date, number_text, to_float,
                                       to_int, utc_date)
from offerflow.functions.text import (accent_fold, contains_any_ci, contract_recode,
                                      description_clean, empty_to_null, location_head,
                                      normal_form, place_key, salary_text, sector_label)

__all__ = [
    "accent_fold", "contains_any_ci", "contract_recode", "description_clean", "empty_to_null",
    "is_iso_date_text", "leading_date", "location_head", "normal_form", "number_text",
    "place_key", "salary_text", "sector_label", "to_float", "to_int", "utc_date",
]
