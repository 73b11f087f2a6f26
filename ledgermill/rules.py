"""Configurable data cleaning rules."""

from dataclasses import dataclass
from typing import Literal, get_args

OUTLIER_STDDEVS = 10.0

ThresholdScope = Literal["batch", "history"]


@dataclass(frozen=True)
class Rules:
    """Validation rules that route bronze rows to the ledger or the reject archive.

    Attributes:
        deviations: Outlier threshold, in standard deviations above the mean absolute amount.
        limit_scope: Rows used to compute the threshold in an incremental run. ``batch`` uses only the
            new rows, so a single extreme amount in 100 rows or fewer always passes. ``history``
            uses all of bronze, at the cost of a full scan.
        reject_missing_amount: Whether to archive rows with a null amount. If false, these rows are
            written to neither the ledger nor the archive.
    """

    deviations: float = OUTLIER_STDDEVS
    limit_scope: ThresholdScope = "batch"
    reject_missing_amount: bool = False

    def __post_init__(self) -> None:
        if not self.deviations > 0:
            raise ValueError(f"deviations must be positive, not {self.deviations}")
        if self.limit_scope not in get_args(ThresholdScope):
            raise ValueError(
                f"limit_scope must be one of {get_args(ThresholdScope)}, not {self.limit_scope!r}"
            )


DEFAULT_RULES = Rules()
