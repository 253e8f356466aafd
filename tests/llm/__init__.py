"""Tests for the training-data operators. All text they generate is synthetic."""
