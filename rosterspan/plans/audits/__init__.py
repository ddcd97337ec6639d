"""Audits of past standby decisions: availability list outcomes and rule compliance of awards."""
