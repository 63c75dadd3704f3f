"""Meter settings and their validation rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column

# Default window, slide, site and request topic for a meter.
DEFAULT_WINDOW_MS = 10_000
DEFAULT_SLIDE_MS = 2_000
DEFAULT_SITE = "hq"
DEFAULT_TOPIC = "usage.requests"

# Document TTLs are in whole seconds, so a shorter window would produce a TTL of zero.
MIN_WINDOW_MS = 1_000


@dataclass(frozen=True)
class Windowing:
    """A trailing window's duration and the slide interval between its evaluation ticks.

    Batch operators also accept columns for these fields, allowing per-row windows.
    """

    window_ms: int | Column = DEFAULT_WINDOW_MS
    slide_ms: int | Column = DEFAULT_SLIDE_MS

    @property
    def active_ms(self) -> int | Column:
        """How long a key stays active after a request: two windows."""
        return 2 * self.window_ms

    @property
    def zero_tail_ms(self) -> int | Column:
        """How long zero counts are emitted for a key after its window becomes empty."""
        return self.active_ms - self.slide_ms

    @property
    def due_ms(self) -> int | Column:
        """How long counts are emitted for a key after a request: the window plus the zero tail."""
        return self.window_ms + self.zero_tail_ms


@dataclass(frozen=True)
class MeterSettings(Windowing):
    """Validated window and slide settings for one site's meter."""

    window_ms: int = DEFAULT_WINDOW_MS
    slide_ms: int = DEFAULT_SLIDE_MS
    site: str = DEFAULT_SITE

    def __post_init__(self) -> None:
        if self.slide_ms <= 0:
            raise ValueError(f"the slide must be positive, not {self.slide_ms} ms")
        if self.window_ms < MIN_WINDOW_MS:
            raise ValueError(
                f"the window must be a second or longer, not {self.window_ms} ms"
            )
        if self.window_ms % self.slide_ms:
            raise ValueError(
                f"the window ({self.window_ms} ms) must be a multiple "
                f"of the slide ({self.slide_ms} ms)"
            )


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming job.

    Attributes:
        checkpoint: Shared checkpoint folder for source offsets and open window state.
        trigger_ms: Trigger interval. With 0, each micro-batch starts as soon as there is input;
            with None, the job processes the available data and stops.
        lateness_ms: Allowed lateness for rows that are out of arrival order.
        ticks_per_release: Number of ticks per key that share a state row and are emitted
            together. 1 gives the lowest latency; higher values make catching up much cheaper.
        state_partitions: Number of state stores. Defaults to the session's shuffle partitions,
            capped at the core count (taken as at least 8 on a cluster) if dynamic allocation is
            off. The first run fixes it for the lifetime of the checkpoint.
        name: Prefix of the query names shown in progress reports.
        late_output: Output folder for messages that exceed `lateness_ms`. Defaults to `late`
            under the checkpoint. Late calls go to the same path with a `_calls` suffix.
        in_order: Whether rows are guaranteed not to be late, as in a replay or with wall-clock
            timestamps. If True, late-row detection is skipped.
        clock_shift_ms: Offset added to all watermarked timestamps. Spark's watermark starts at
            the Unix epoch and treats earlier rows as late.
        single_batch: Whether to stop after one micro-batch.
    """

    checkpoint: str
    trigger_ms: int | None = 0
    lateness_ms: int = 0
    ticks_per_release: int = 1
    state_partitions: int | None = None
    name: str | None = None
    late_output: str | None = None
    in_order: bool = False
    clock_shift_ms: int = 0
    single_batch: bool = False


@dataclass(frozen=True)
class RestartBudget:
    """Restart limit for a failed job: at most `restarts` restarts in any `within_s` seconds."""

    restarts: int = 3
    within_s: float = 60.0


DEFAULT_SETTINGS = MeterSettings()
