"""Reusable DataFrame operators shared by the jobs in ``recordsmith.plans``."""
