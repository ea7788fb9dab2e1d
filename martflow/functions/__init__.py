"""Reusable column expressions: money, time, events, text and privacy helpers."""
