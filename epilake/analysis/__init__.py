"""Calendar-based time series and aggregates over the silver tables.

All window functions run after a panel is aggregated to one row per country and date. Window partition size is therefore
bounded by the date range, regardless of how many districts or duplicate rows a country reports.
"""
