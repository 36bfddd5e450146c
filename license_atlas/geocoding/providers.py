"""Batch and single-address geocoding providers and their request limits."""

from collections.abc import Callable
from dataclasses import dataclass

# Takes a payload and a timeout in seconds; returns the HTTP status and response body.
Client = Callable[[str, float], tuple[int, str]]


@dataclass(frozen=True)
class Provider:
    """Geocoder limits. Responses are written every `calls_per_file` and cached every `calls_per_wave`."""

    name: str
    calls_at_once: int
    time_limit_s: float
    calls_per_file: int
    calls_per_wave: int


BATCH = Provider(
    "batch", calls_at_once=4, time_limit_s=300, calls_per_file=1, calls_per_wave=32
)
SINGLE = Provider(
    "single", calls_at_once=10, time_limit_s=10, calls_per_file=25, calls_per_wave=500
)

BATCH_SIZE = 5000

# The single-address provider charges per call, so it is used only when a state's workload is small.
MAX_SINGLE_KEYS = 3000
