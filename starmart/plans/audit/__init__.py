"""Audit a published star schema: key integrity, spelling variants, control totals and source reconciliation."""
