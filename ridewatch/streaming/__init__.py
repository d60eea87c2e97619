"""Structured Streaming operators and jobs: the per-ride alert processor, the
deadline join, deduplication, windowed rollups, running counts, and bounded
replays that flush pending timers when a finite input ends."""
