"""Column-level building blocks: value cleaning, frequencies and hashed randoms."""

from panelcast.functions.frequency import Frequency, frequency
from panelcast.functions.values import finite_or_null

__all__ = ["Frequency", "frequency", "finite_or_null"]
