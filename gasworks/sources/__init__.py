"""Landed inputs turned into rows: API responses, EU pages, rig sheets, landing pages."""
