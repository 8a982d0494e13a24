"""Analytics on daily bars.

Bars are unique by symbol and date, so per-symbol windows are bounded by the date range. Data scales with symbol count.
"""
