"""Jobs over stored tables: warehouse build and refresh, reports, audits, exports."""
