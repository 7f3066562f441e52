"""The ten KPIs, their roll-ups and daily data quality verdicts."""
