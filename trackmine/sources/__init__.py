"""Readers for recordings, observation tables and stored samples."""
