"""Trigger and rate limit settings for streaming queries."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch settings. If ``interval`` is set, a batch is triggered every ``interval`` seconds until the job
    is stopped. Otherwise, the job processes all available data and exits.

    Each batch reads at most ``files_per_batch`` files from a directory or ``messages_per_batch`` messages from a
    Kafka topic and defers the rest, so progress through a large backlog is checkpointed incrementally.
    """

    interval: float | None = None
    files_per_batch: int = 10_000
    messages_per_batch: int = 1_000_000_000

    @property
    def trigger(self) -> dict[str, bool | str]:
        """Keyword arguments for ``DataStreamWriter.trigger``."""
        if self.interval is None:
            return {"availableNow": True}
        return {"processingTime": f"{int(self.interval * 1000)} milliseconds"}
