"""Dashboard metrics: slicers, cross-filtering, KPI cards and charts."""
