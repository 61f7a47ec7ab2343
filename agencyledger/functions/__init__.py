"""Reusable ``Column`` expressions: dates, text, amounts and identifiers."""

from agencyledger.functions.temporal import (LIVE_UNTIL, day_range, is_live, live_and_valid_on,
                                             role_active_on, valid_on)
from agencyledger.functions.text import (after_first, before_first, commas_to_semicolons,
                                         modality_of, pad_code, person_name, policy_number_of,
                                         policy_text_of)

__all__ = [
    "LIVE_UNTIL", "day_range", "is_live", "live_and_valid_on", "role_active_on", "valid_on",
    "after_first", "before_first", "commas_to_semicolons", "modality_of", "pad_code",
    "person_name", "policy_number_of", "policy_text_of",
    
]
