"""Incremental processing of recordings as their arrival announcements stream in."""
