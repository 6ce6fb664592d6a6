"""Analyses, reports and batch jobs, composed from sources and operators."""
