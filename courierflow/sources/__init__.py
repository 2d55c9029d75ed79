"""Typed scans, log decoding, and snapshot publishing."""
