"""Replay the watermark over stored events to identify late events, their causes and the impact of other settings."""
