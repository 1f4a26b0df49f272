"""The declared contract that drives every gate check, rule and transform.

A contract names the columns a file must carry, how header names map to the
record columns used inside the engine, which columns are mandatory, which
must hold digits, how dates are read and which defaults the cleaned output
uses. Operators take a contract instead of hard-coding one table, so the
same jobs can run over any CSV feed; ``sluice.presets`` holds the listings
contract.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Contract:
    # Header names in their normalised form, in output order.
    headers: tuple[str, ...]
    # Record column used inside the engine for each header name.
    record_columns: tuple[str, ...]
    # Rows where all of these are NULL (standard) or blank (strict) are rejected.
    any_of: tuple[str, ...]
    # (header, reason) pairs checked in order: a non-NULL value must be all digits.
    digit_checks: tuple[tuple[str, str], ...]
    # Strict profile: one shared reason for every digit check.
    strict_digit_reason: str
    date_header: str
    date_formats: tuple[str, ...]
    date_default: str
    # Cleaned-output defaults.
    type_header: str
    type_default: str
    location_header: str
    lat_default: float
    lon_default: float
    grid_headers: tuple[str, str]
    grid_defaults: tuple[int, int]
    limit_default: int
    name_header: str
    address_header: str
    suffix: str = ".csv"
    reasons: dict = field(default_factory=dict)

    def column(self, header: str) -> str:
        return self.record_columns[self.headers.index(header)]

    @property
    def width(self) -> int:
        return len(self.headers)

    def reason(self, key: str) -> str:
        return self.reasons[key]
