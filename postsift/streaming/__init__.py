"""Streaming scoring of live posts."""

from .score_stream import run_until_caught_up, scored_stream, start_scoring

__all__ = ["run_until_caught_up", "scored_stream", "start_scoring"]
