"""Reconciliation steps and the extra operators built on them."""
