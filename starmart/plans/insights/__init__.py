"""Analyses beyond the dashboard: growth, genres and countries, running times and forecasts."""
