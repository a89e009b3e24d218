"""Settings shared by the whole library."""

from __future__ import annotations

from dataclasses import dataclass

# Exact type of quantities, prices and revenues: 14 integer digits and 9
# decimals, so a product of two values keeps all 9 decimals.
AMOUNT_TYPE = "decimal(23,9)"
# Type of sums of amounts.
TOTAL_TYPE = "decimal(38,9)"


@dataclass(frozen=True)
class Labels:
    """How company texts map to market segments.

    A sale line belongs to the focal company when its trimmed, lower-cased
    company text equals ``focal``, to the rival chain when it equals
    ``chain``, and to "other" (independents, blanks, nulls, look-alikes)
    otherwise.
    """

    focal: str = "own"
    chain: str = "chain"
