"""Writers for CSV exports, warehouse tables and tables that support upserts."""
