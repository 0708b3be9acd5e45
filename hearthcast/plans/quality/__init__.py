"""Data profiles and quality audits that check whether the trackers are suitable for modelling."""
