"""Shipwreck survival jobs: load and clean passenger lists, and cross-tabulate them by outcome."""
