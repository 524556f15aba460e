"""Feeds, state updates, audits and analytics composed from the operators."""
