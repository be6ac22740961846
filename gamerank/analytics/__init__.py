"""Reports on players, openings, outcomes and activity."""
