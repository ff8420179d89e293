"""Writers for published stages, quarantine tables and catalog tables."""
