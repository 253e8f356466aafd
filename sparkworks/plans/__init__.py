"""Execution planning utilities: staging, size checks, skew handling and iteration."""
