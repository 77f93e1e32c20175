"""Tests for the table-agnostic operators, using tables unrelated to the staffing schema."""
