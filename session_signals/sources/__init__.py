"""I/O for feeds, stored tables, exports and the shared scratch folder."""
