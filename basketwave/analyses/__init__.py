"""Analyses beyond the KPI table: data quality audits, market structure, buyer behaviour and approximate metrics."""
