"""Audience, session, trend and abuse reports computed from stored events."""
