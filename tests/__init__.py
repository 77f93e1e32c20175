"""Tests for the tableguard library."""
