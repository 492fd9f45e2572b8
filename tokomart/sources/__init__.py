"""Reading feeds and stored tables; writing tables and CSV exports."""
