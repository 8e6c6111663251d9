"""Streaming jobs: staging of landed deliveries, each symbol's latest bar and
the run summary, restart-safe through checkpoints and per-epoch outputs."""

from marketlens.streaming.jobs import (
    compact_staged,
    latest_bars_stream,
    latest_bars_view,
    quarantine_view,
    run_log_stream,
    run_log_view,
    stage_landed_stream,
    staged_view,
)

__all__ = [
    "compact_staged",
    "latest_bars_stream",
    "latest_bars_view",
    "quarantine_view",
    "run_log_stream",
    "run_log_view",
    "stage_landed_stream",
    "staged_view",
]
