"""Scalar column helpers: numbers, time, text and geometry."""

from civitas.functions.numeric import percent, round_half_away
from civitas.functions.text import blank_to_null, utrim
from civitas.functions.timefn import epoch_ms_to_local, epoch_ms_to_utc_date

__all__ = ["percent", "round_half_away", "blank_to_null", "utrim",
           "epoch_ms_to_local", "epoch_ms_to_utc_date"]
