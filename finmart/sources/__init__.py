"""Sources: reading stored tables and landed API pages, and building requests."""
