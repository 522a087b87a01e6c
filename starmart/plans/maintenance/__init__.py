"""Incremental updates to the catalogue and its star schema from a change data capture (CDC) feed."""
