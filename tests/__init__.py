"""Test suite for stratokeep."""
