"""Tests for the fundtally package."""
